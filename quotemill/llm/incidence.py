"""Task-local operations on the document-shingle incidence matrix."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from quotemill.llm.arrays import (
    HASH_MULTIPLIER,
    iter_batch_ranges,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from quotemill.llm.words import WHITE_SPACE, split_words

_PANEL_COLUMNS = 2048
_PRODUCTS_PER_BATCH = 1 << 20
# Dense multiplication is cheaper for columns that contribute to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 256

SparseRows = tuple[np.ndarray, np.ndarray]


def shingle_hashes(texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> SparseRows:
    """Return 64-bit word shingle hashes and per-text offsets. A text under ``shingle_size`` words is one shingle."""
    words = split_words(texts, WHITE_SPACE)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )[words.ids]
    remaining = words.remaining()
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(shingle_size):
        hashes += np.roll(word_hashes, -offset) * (remaining > offset)
        hashes = (hashes ^ hashes >> np.uint64(29)) * HASH_MULTIPLIER
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return hashes[concat_ranges(words.bounds[:-1], shingle_counts)], sizes_to_offsets(
        shingle_counts
    )


def count_pairwise_overlaps(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows.

    Outer products of sparse columns are accumulated cell by cell, while the few dense columns are
    multiplied as dense panels. Both paths use fixed-size batches.
    """
    unique_columns, columns = np.unique(
        np.concatenate((left[0], right[0])), return_inverse=True
    )
    operands = zip(np.split(columns, [len(left[0])]), (left[1], right[1]))
    left_csc, right_csc = (
        _BinaryCscMatrix(col_indices, row_offsets, len(unique_columns))
        for col_indices, row_offsets in operands
    )
    counts = np.zeros((left_csc.height, right_csc.height), np.int64)
    product_counts = left_csc.sizes * right_csc.sizes
    dense_cols = np.flatnonzero(product_counts > counts.size * _DENSITY_THRESHOLD)
    for start in range(0, len(dense_cols), _PANEL_COLUMNS):
        panel_cols = dense_cols[start : start + _PANEL_COLUMNS]
        counts += (left_csc.panel(panel_cols) @ right_csc.panel(panel_cols).T).astype(
            np.int64
        )
    product_counts[dense_cols] = 0
    sparse_cols = np.flatnonzero(product_counts)
    for start, end in iter_batch_ranges(
        sizes_to_offsets(product_counts[sparse_cols]), _PRODUCTS_PER_BATCH
    ):
        batch_cols = sparse_cols[start:end]
        repeated_cols = np.repeat(batch_cols, left_csc.sizes[batch_cols])
        flat_indices = np.repeat(
            left_csc.rows_of(batch_cols) * right_csc.height,
            right_csc.sizes[repeated_cols],
        ) + right_csc.rows_of(repeated_cols)
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts


class _BinaryCscMatrix:
    """A binary matrix in compressed sparse column (CSC) format."""

    def __init__(self, columns: np.ndarray, row_offsets: np.ndarray, width: int):
        self.height = len(row_offsets) - 1
        self.sizes = np.bincount(columns, minlength=width)
        self._starts = sizes_to_offsets(self.sizes)
        self._rows = offsets_to_row_indices(row_offsets)[np.argsort(columns)]

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.sizes[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.height, len(columns)), np.float32)
        dense[
            self.rows_of(columns),
            np.repeat(np.arange(len(columns)), self.sizes[columns]),
        ] = 1
        return dense
