"""In-memory suffix sorting within a single task."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm.arrays import iter_batch_ranges, run_start_mask, run_offsets

PERIOD = 64
# A minimum difference cover modulo 64: every residue is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BUCKET = 1 << 15


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a positive integer sequence, in lexicographic order."""
    bits = int(symbols.max(initial=1)).bit_length()
    depth = 63 // bits
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(depth):
        keys <<= bits
        keys[: max(len(keys) - offset, 0)] |= symbols[offset:]
    order = np.argsort(keys)
    _rank_by_doubling(order, run_start_mask(keys[order]), depth)
    return order


def longest_match_lengths(
    symbols: np.ndarray, starts: np.ndarray, pattern_starts: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``starts`` with any in ``pattern_starts``.

    The two position sets must be disjoint, and the last symbol must be unique. Prefix doubling runs until
    all ranks are distinct. The best match is then the preceding or following pattern in the final ranking,
    and the LCP length is computed by binary lifting over the earlier rankings.
    """
    rankings = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
    while (ranks := rankings[-1]).max() + 1 < len(symbols):
        rank_pairs = ranks.astype(np.int64) << 32 | np.roll(
            ranks, -(1 << len(rankings) - 1)
        )
        rankings.append(np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32))
    pattern_starts = pattern_starts[np.argsort(ranks[pattern_starts])]
    insertion_points = np.searchsorted(ranks[pattern_starts], ranks[starts])
    neighbours = pattern_starts.take(
        [insertion_points - 1, insertion_points], mode="clip"
    )
    lcp = np.zeros_like(neighbours)
    for bit, ranks in reversed(list(enumerate(rankings[:-1]))):
        lcp += (ranks[starts + lcp] == ranks[neighbours + lcp]) * (1 << bit)
    return lcp.max(axis=0)


class BlockwiseSorter:
    """Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

    Only the suffixes sampled by the cover, about one in seven, are ranked in advance. The others are
    sorted one bucket at a time by their first ``PERIOD`` bytes. For any two positions, some shift below
    ``PERIOD`` moves both onto the cover, so one rank comparison breaks a tie of any length.
    """

    def __init__(
        self, data: np.ndarray, suffixes_per_bucket: int = SUFFIXES_PER_BUCKET
    ):
        self._bucket_suffixes = suffixes_per_bucket
        self._data = np.concatenate((data, np.zeros(3 * PERIOD, np.uint8)))
        residues = np.arange(PERIOD)
        in_cover = np.isin(np.add.outer(residues, residues) % PERIOD, DIFFERENCE_COVER)
        self._shifts = (in_cover[:, None] & in_cover[None, :]).argmax(axis=2)
        self._cover_place = np.searchsorted(DIFFERENCE_COVER, residues)
        sample = np.add.outer(
            np.arange(0, len(data) + PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        sorted_sample, is_group_start = map(
            np.concatenate, zip(*self._by_first_bytes(sample))
        )
        self._ranks = _rank_by_doubling(
            self._sample_index(sorted_sample), is_group_start, len(DIFFERENCE_COVER)
        )

    def sorted_buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in order, one bucket at a time."""
        return (self._break_ties(*bucket) for bucket in self._by_first_bytes(starts))

    def differs_from_previous(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask marking the first suffix and each whose ``length``-byte prefix differs from the previous one."""
        is_group_start = np.ones(len(starts), bool)
        for first in range(1, len(starts), self._bucket_suffixes):
            end = first + self._bucket_suffixes
            is_group_start[first:end] = run_start_mask(
                self._heads(starts[first - 1 : end], length)
            )[1:]
        return is_group_start

    def _heads(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (
            sliding_window_view(self._data, length)[starts].view(f"S{length}").ravel()
        )

    def _sample_index(self, starts: np.ndarray) -> np.ndarray:
        return (
            starts // PERIOD * len(DIFFERENCE_COVER)
            + self._cover_place[starts % PERIOD]
        )

    def _by_first_bytes(
        self, starts: np.ndarray, depth: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield buckets sorted by ``PERIOD``-byte prefix, each with a mask marking where the prefix changes.

        If ``starts`` exceeds the bucket size, its suffixes must share their first ``depth`` bytes.
        """
        if len(starts) <= self._bucket_suffixes:
            prefixes = self._heads(starts, PERIOD)
            order = np.argsort(prefixes)
            yield starts[order], run_start_mask(prefixes[order])
        elif depth == PERIOD:
            yield starts, np.arange(len(starts)) == 0
        else:
            digits = (
                self._data[starts + depth].astype(np.uint16) << 8
                | self._data[starts + depth + 1]
            )
            order = np.argsort(digits, kind="stable")
            offsets = run_offsets(digits[order])
            starts[:] = starts[order]
            del digits, order
            for first, end in iter_batch_ranges(offsets, self._bucket_suffixes):
                yield from self._by_first_bytes(
                    starts[offsets[first] : offsets[end]], depth + 2
                )

    def _break_ties(self, starts: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
        """Run a vectorized quicksort over all tied groups, comparing by the ranks of the sampled suffixes."""
        indices = np.arange(len(starts))
        rng = np.random.default_rng(0)
        while (is_tied := _tie_mask(is_group_start)).any():
            indices = indices[is_tied]
            group_ids = np.cumsum(is_group_start[is_tied]) - 1
            suffixes, offsets = starts[indices], run_offsets(group_ids)
            pivots = suffixes[rng.integers(offsets[:-1], offsets[1:])][group_ids]
            shift = self._shifts[suffixes % PERIOD, pivots % PERIOD]
            suffix_ranks, pivot_ranks = (
                self._ranks[self._sample_index(positions + shift)]
                for positions in (suffixes, pivots)
            )
            keys = group_ids * 3 + np.sign(suffix_ranks - pivot_ranks)
            order = np.argsort(keys, kind="stable")
            starts[indices], is_group_start = suffixes[order], run_start_mask(
                keys[order]
            )
        return starts


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))


def _rank_by_doubling(
    order: np.ndarray, is_group_start: np.ndarray, step: int
) -> np.ndarray:
    """Finish sorting ``order`` in place by prefix doubling, and return each suffix's rank.

    On entry, suffix ``i`` is sorted by its prefix up to the start of suffix ``i + step``, and ``is_group_start``
    marks the first suffix of each tied group. Each pass doubles ``step`` and sorts only the remaining ties.
    """
    size = len(order)
    ranks = np.empty(size, np.int64)
    indices = np.arange(size)
    while len(indices):
        ranks[order[indices]] = np.maximum.accumulate(indices * is_group_start)
        indices = indices[_tie_mask(is_group_start)]
        suffixes = order[indices]
        secondary_keys = np.where(
            suffixes + step < size,
            size + ranks[(suffixes + step) % size],
            size - 1 - suffixes,
        )
        keys = ranks[suffixes] * 2 * size + secondary_keys
        key_order = np.argsort(keys)
        order[indices], is_group_start, step = (
            suffixes[key_order],
            run_start_mask(keys[key_order]),
            step * 2,
        )
    return ranks
