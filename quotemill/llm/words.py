"""Vectorized tokenization of text batches, without creating a Python object per token."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quotemill.llm.arrays import (
    iter_batch_ranges,
    pack_binary,
    reduce_rows,
    unpack_binary,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
BATCH_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` consists of ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))

    def places_in(self, word_list: pa.Array) -> np.ndarray:
        """Return each token's index in ``word_list``, or -1 if it is absent."""
        return (
            pc.index_in(self.vocabulary, word_list.cast(pa.binary()))
            .fill_null(-1)
            .to_numpy()[self.ids]
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes, lower: bool = True
) -> TokenizedTexts:
    """Tokenize texts on any of the ASCII ``separators``. ``lower`` affects only A to Z. Nulls yield no tokens."""
    data, offsets = unpack_binary(texts)
    in_token = ~isin_bytes(data, separators)
    is_start = in_token.copy()
    is_start[1:] &= ~in_token[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_token[text_starts]
    token_data = data[in_token]
    if lower:
        token_data = np.frombuffer(token_data.tobytes().lower(), np.uint8)
    tokens = pack_binary(
        token_data, np.append(np.flatnonzero(is_start[in_token]), len(token_data))
    ).dictionary_encode()
    ids = tokens.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        ids, np.searchsorted(np.flatnonzero(is_start), offsets), tokens.dictionary
    )


def isin_bytes(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(code in byte_set for code in range(256))), bool
    )


def count_bytes(texts: pa.Array, byte_set: bytes) -> np.ndarray:
    """Count the UTF-8 bytes of each text that are in ``byte_set``."""
    data, offsets = unpack_binary(texts)
    return reduce_rows(np.add, isin_bytes(data, byte_set), offsets)


def make_text_udf(
    func: Callable[..., dict], schema_ddl: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Wrap ``func``, which maps an array of texts to a dict of arrays, in an Arrow UDF that returns a struct.

    Each call to ``func`` receives at most ``batch_bytes`` of text, or a single oversized text, along with
    the corresponding rows of any additional columns.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start, end in iter_batch_ranges(unpack_binary(columns[0])[1], batch_bytes):
            result = func(*(column[start:end] for column in columns))
            arrays = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in every filter on its result.
    return F.arrow_udf(apply, schema).asNondeterministic()
