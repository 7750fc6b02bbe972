"""Count-based text quality signals."""

from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from quotemill.llm.arrays import distinct, offsets_to_row_indices, reduce_rows
from quotemill.llm.stop_words import STOP_WORDS
from quotemill.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    count_bytes,
    split_words,
    make_text_udf,
)

SYMBOLS = b"#*$%&|<>"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_stop_words",
)

# In UTF-8, every non-ASCII character has exactly one of these bytes.
_UTF8_LEADING_BYTES = bytes(range(0xC0, 0x100))
_WORD_CHAR_START_BYTES = (
    bytes(code for code in range(0x80) if code not in WHITE_SPACE) + _UTF8_LEADING_BYTES
)


def text_signals(text: Column) -> Column:
    """Return a struct of ``SIGNALS``. Words are split on ASCII whitespace, and null text has no words.

    ``word_chars`` counts the code points in words. Letters include ASCII letters and all non-ASCII characters.
    Blank lines are ignored, and ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words``
    counts the words covered by a word trigram that occurs more than once in the text.
    """
    return make_text_udf(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )(text.cast("string"))


def _compute_signals(texts: pa.Array) -> dict:
    words = split_words(texts, WHITE_SPACE, lower=False)
    lines = split_words(texts, b"\n", lower=False)
    is_nonblank = (count_bytes(lines.vocabulary, _WORD_CHAR_START_BYTES) > 0)[lines.ids]
    n_lines = reduce_rows(np.add, is_nonblank, lines.bounds)
    distinct_line_rows = (
        distinct((offsets_to_row_indices(lines.bounds) << 32 | lines.ids)[is_nonblank])
        >> 32
    )
    return {
        "n_words": words.counts,
        "word_chars": count_bytes(texts, _WORD_CHAR_START_BYTES),
        "n_symbols": count_bytes(texts, SYMBOLS),
        "n_dup_lines": n_lines - np.bincount(distinct_line_rows, minlength=len(texts)),
        "n_repeat_words": reduce_rows(np.add, _in_repeated_window(words), words.bounds),
        "n_lines": n_lines,
        "n_letters": count_bytes(texts, ascii_letters.encode() + _UTF8_LEADING_BYTES),
        "n_capitals": count_bytes(texts, ascii_uppercase.encode()),
        "n_stop_words": reduce_rows(
            np.add, words.places_in(pa.array(STOP_WORDS)) >= 0, words.bounds
        ),
    }


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= 3)
    vocab_size = len(words.vocabulary)
    ngram_ids = (
        offsets_to_row_indices(words.bounds)[starts] * vocab_size + words.ids[starts]
    )
    for offset in (1, 2):
        encoded = pa.array(
            ngram_ids * vocab_size + words.ids[starts + offset]
        ).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[repeat_starts] = is_covered[repeat_starts + 1] = is_covered[
        repeat_starts + 2
    ] = True
    return is_covered
