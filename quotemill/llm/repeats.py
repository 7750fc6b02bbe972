"""Exact substring deduplication using a suffix array per bucket.

A window is the first ``length`` bytes of a suffix. Its anchor is its minimizer: the smallest hash of
any k-gram in it. Equal windows have the same anchor, so suffixes can be partitioned by anchor into
buckets that are sorted independently. Adjacent windows usually share an anchor and are shuffled as one
text segment. Segments whose anchor is unique in the corpus are filtered out before the shuffle.

Each bucket builds its suffix array blockwise with a difference cover. Equal windows are adjacent in it,
and all but the earliest are duplicates. Hashes are used only for partitioning; matches compare bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotemill.llm.arrays import (
    HASH_MULTIPLIER,
    iter_batch_ranges,
    sizes_to_offsets,
    run_start_mask,
    merge_spans,
    pack_binary,
    concat_ranges,
    to_struct_lists,
    run_offsets,
    unpack_binary,
)
from quotemill.llm.blocks import BLOCK_BYTES, DocumentBlocks, Magnitudes
from quotemill.llm.suffix_sort import BlockwiseSorter

# A run of consecutive windows in one document. Sorting by the fields in order gives corpus order.
_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("row_key", "<i8"), ("start", "<i4"), ("windows", "<i4")]
)
_SCAN_BYTES = 1 << 15
_BUCKETS_PER_BLOCK = 2


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = 1 << 15,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also starts earlier in the input.

    Occurrences are ordered by document id, then by offset; a substring never spans two documents.
    The result has ``doc_id``, ``n_bytes`` (the size of the UTF-8 text), ``removed`` (the maximal spans,
    as ``start`` and ``end`` byte offsets), ``kept_bytes``, and ``text``, in which partially removed
    characters are replaced with U+FFFD.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one
    document, and different texts with the same id are ordered by hash. An empty corpus returns no rows.

    The last two arguments affect only performance. To limit bucket skew, windows whose anchor occurs more
    than ``hot_anchor`` times are deduplicated within each block and then partitioned individually.
    """
    if length < 1:
        raise ValueError("The length must be at least 1.")
    blocks = DocumentBlocks(docs, block_bytes)
    finder = _DuplicateFinder(length, blocks.count, hot_anchor)
    segments = blocks.with_key_counts(
        lambda block: finder.anchor_keys(block),
        lambda block, get_log2_counts: finder.deal(block, get_log2_counts),
        "bucket long, places binary, texts binary, known binary",
    )
    duplicates = segments.groupBy("bucket").applyInArrow(
        lambda bucket: finder.sort(bucket), "block long, places binary"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
    deduplicated = blocks.meet(
        duplicates, lambda block, matches: finder.cut(block, matches), schema
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. Each run adds its weight to the anchor's occurrence count."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class _DuplicateFinder:
    length: int
    blocks: int
    hot_anchor: int

    def anchor_keys(self, block: pa.Table) -> np.ndarray:
        runs = self._runs(*unpack_binary(_sort_block(block)["text"]))
        return np.repeat(runs.anchors, runs.weights)

    def deal(self, block: pa.Table, get_log2_counts: Magnitudes) -> pa.Table:
        """Partition the block's candidate segments by bucket. ``known`` holds duplicates found within the block."""
        block = _sort_block(block)
        data, offsets = unpack_binary(block["text"])
        runs = self._runs(data, offsets)
        anchor_counts = 2.0 ** get_log2_counts(runs.anchors)
        starts, windows, anchors, anchor_counts = (
            values[anchor_counts > 1] for values in (*runs[:3], anchor_counts)
        )
        row = np.searchsorted(offsets, starts, "right") - 1
        ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        locations = np.rec.fromarrays(
            (
                ids[row],
                block["row_key"].to_numpy()[row],
                starts - offsets[row],
                windows,
            ),
            _LOCATION_DTYPE,
        )
        texts = _extract_slices(data, starts, windows + self.length - 1)
        is_first = _first_occurrence_mask(texts)
        is_hot = anchor_counts > self.hot_anchor
        hot_locations, hot_texts, local_duplicates = self._thin_out(
            locations[is_first & is_hot], texts.filter(is_first & is_hot)
        )
        hot_hashes = np.fromiter(
            map(xxh3_64_intdigest, hot_texts.to_numpy(False)), np.uint64
        )

        keys = np.concatenate((anchors[is_first & ~is_hot], hot_hashes)) >> np.uint64(
            32
        )
        buckets = keys.astype(np.int64) % (self.blocks * _BUCKETS_PER_BLOCK)
        order = np.argsort(buckets, kind="stable")
        candidates = np.concatenate((locations[is_first & ~is_hot], hot_locations))[
            order
        ]
        text_bytes, text_offsets = unpack_binary(
            pa.concat_arrays([texts.filter(is_first & ~is_hot), hot_texts]).take(order)
        )
        local_duplicates = np.concatenate((local_duplicates, locations[~is_first]))
        bucket_offsets = run_offsets(buckets[order])
        return pa.table(
            {
                "bucket": buckets[order][bucket_offsets[:-1]],
                "places": pack_binary(candidates, bucket_offsets),
                "texts": pack_binary(text_bytes, text_offsets[bucket_offsets]),
                "known": pack_binary(
                    local_duplicates,
                    np.linspace(
                        0, len(local_duplicates), len(bucket_offsets), dtype=np.int64
                    ),
                ),
            }
        )

    def sort(self, bucket: pa.Table) -> pa.Table:
        """Return the locations of the bucket's duplicate windows, grouped by block."""
        locations, _ = unpack_binary(bucket["places"], _LOCATION_DTYPE)
        texts = pack_binary(
            unpack_binary(bucket["texts"])[0],
            sizes_to_offsets(locations["windows"] + self.length - 1),
        )
        order = np.lexsort(
            (locations["start"], locations["row_key"], locations["doc_id"])
        )
        locations = locations[order]
        texts = texts.take(order)
        is_first = _first_occurrence_mask(texts)
        duplicate_windows = _filter_locations(
            locations[is_first], self._repeated_windows(texts.filter(is_first))
        )
        duplicates = np.concatenate(
            (
                duplicate_windows,
                locations[~is_first],
                unpack_binary(bucket["known"], _LOCATION_DTYPE)[0],
            )
        )
        duplicates = duplicates[
            np.argsort(duplicates["row_key"] % self.blocks, kind="stable")
        ]
        block_ids = duplicates["row_key"] % self.blocks
        block_offsets = run_offsets(block_ids)
        return pa.table(
            {
                "block": block_ids[block_offsets[:-1]],
                "places": pack_binary(duplicates, block_offsets),
            }
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the bytes covered by duplicate windows from the block's documents."""
        block = block.sort_by("row_key")
        data, offsets = unpack_binary(block["text"])
        locations, _ = unpack_binary(duplicates["places"], _LOCATION_DTYPE)
        starts = (
            np.searchsorted(block["row_key"].to_numpy(), locations["row_key"]) << 32
            | locations["start"]
        )
        starts, ends = merge_spans(
            starts, starts + locations["windows"] + self.length - 1
        )
        row = starts >> 32
        starts = starts & 0xFFFFFFFF
        ends = ends & 0xFFFFFFFF
        span_offsets = np.searchsorted(row, np.arange(len(block) + 1))
        boundaries = np.column_stack(
            (offsets[row] + starts, offsets[row] + ends)
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_struct_lists(span_offsets, start=starts, end=ends),
                "kept_bytes": pack_binary(
                    data[keep_mask],
                    offsets - sizes_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> _AnchorRuns:
        """Group each document's windows into runs by anchor, scanning in chunks that fit the CPU cache."""
        n_windows = max(len(data) - self.length + 1, 0)
        boundaries = np.sort(np.concatenate((offsets, offsets - self.length + 1)))
        chunk_runs = [
            (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))
        ]
        for offset in range(0, n_windows, _SCAN_BYTES):
            anchors, anchor_at_start = _compute_anchors(
                data[offset : offset + _SCAN_BYTES + self.length - 1], self.length
            )
            is_run_start = run_start_mask(anchors)
            is_run_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, (offset, offset + len(anchors))))
                ]
                - offset
            ] = True
            starts = np.flatnonzero(is_run_start)
            # A run that continues after its anchor slides out of the window may contain duplicates internally.
            anchor_recurs = np.logical_or.reduceat(
                anchor_at_start & ~np.roll(is_run_start, -1), starts
            )
            chunk_runs.append(
                (starts + offset, anchors[starts] * HASH_MULTIPLIER, anchor_recurs)
            )
        starts, anchors, anchor_recurs = map(np.concatenate, zip(*chunk_runs))
        windows = np.diff(starts, append=n_windows)
        in_bounds = (
            starts + self.length <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        return _AnchorRuns(
            *(
                values[in_bounds]
                for values in (
                    starts,
                    windows,
                    anchors,
                    1 + anchor_recurs + windows // self.length,
                )
            )
        )

    def _repeated_windows(self, texts: pa.Array) -> np.ndarray:
        """Return a mask over the segments' windows, in order, marking duplicates of an earlier window."""
        data, offsets = unpack_binary(texts)
        sorter = BlockwiseSorter(data)
        starts = concat_ranges(offsets[:-1], np.diff(offsets) - self.length + 1)
        suffixes = np.concatenate(list(sorter.sorted_buckets(starts.copy())))
        group_starts = np.flatnonzero(
            sorter.differs_from_previous(suffixes, self.length)
        )
        is_duplicate = np.ones(len(data), bool)
        is_duplicate[np.minimum.reduceat(suffixes, group_starts)] = False
        return is_duplicate[starts]

    def _thin_out(
        self, locations: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the locations and texts of the segments' distinct windows, and the locations of their duplicates."""
        is_duplicate = self._repeated_windows(texts)
        (data, offsets), window_offsets = unpack_binary(texts), sizes_to_offsets(
            locations["windows"]
        )
        indices = np.flatnonzero(~is_duplicate)
        segment = np.searchsorted(window_offsets, indices, "right") - 1
        unique_texts = _extract_slices(
            data,
            offsets[segment] + indices - window_offsets[segment],
            np.full(len(indices), self.length),
        )
        return (
            _slice_locations(locations, indices, 1),
            unique_texts,
            _filter_locations(locations, is_duplicate),
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it is at the window's start. K-grams span at most half a window."""
    hashes = (data + np.uint64(1)) * HASH_MULTIPLIER
    k = 1
    while k * 4 <= length:
        hashes = (
            (hashes ^ hashes >> np.uint64(29))[:-k] + hashes[k:]
        ) * HASH_MULTIPLIER
        k *= 2
    min_hashes, covered = hashes, k
    while covered < length:
        step = min(covered - k + 1, length - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes, min_hashes == hashes[: len(min_hashes)]


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    offsets = sizes_to_offsets(sizes)
    chunks = [
        data[concat_ranges(starts[first:end], sizes[first:end])]
        for first, end in iter_batch_ranges(offsets, _SCAN_BYTES)
    ]
    return pack_binary(np.concatenate([data[:0], *chunks]), offsets)


def _first_occurrence_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask marking the first occurrence of each distinct text."""
    return run_start_mask(
        np.maximum.accumulate(texts.dictionary_encode().indices.to_numpy())
    )


def _filter_locations(locations: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the locations of the windows selected by ``mask``, which has one flag per window in ``locations``."""
    is_run_start = run_start_mask(mask)
    is_run_start[sizes_to_offsets(locations["windows"])[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return _slice_locations(
        locations, run_starts, np.diff(run_starts, append=len(mask))
    )[mask[run_starts]]


def _slice_locations(
    locations: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """Return runs of ``counts`` windows beginning at ``starts``, which index the flattened windows of ``locations``."""
    window_offsets = sizes_to_offsets(locations["windows"])
    segment = np.searchsorted(window_offsets, starts, "right") - 1
    sliced = locations[segment]
    sliced["start"] += starts - window_offsets[segment]
    sliced["windows"] = counts
    return sliced
