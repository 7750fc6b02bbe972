"""Detect benchmark contamination in training documents using a suffix array per corpus shard.

The corpus is never shuffled. Each task splits its documents into shards, builds a word-level suffix
array for each shard, and binary-searches it for every suffix of every benchmark item.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    iter_batch_ranges,
    sizes_to_offsets,
    distinct,
    merge_spans,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_lists,
    reduce_rows,
)
from quotemill.llm.frames import settle, unnest_columns, nest_columns
from quotemill.llm.suffix_sort import longest_match_lengths, build_suffix_array
from quotemill.llm.words import (
    BATCH_BYTES,
    NON_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    make_text_udf,
)

BROADCAST_BYTES = 16 << 20

_OCCURRENCES_PER_BATCH = 1 << 20
_MATCH_SCHEMA = """n_words long, longest_match long, longest_match_start long,
    matches array<struct<start: long, end: long, item_id: string>>"""
# The number of words in the union of the matched spans.
_MATCHED_WORD_COUNT_SQL = """aggregate(
    sort_array(matches),
    named_struct('words', 0L, 'end', 0L),
    (seen, span) -> named_struct(
        'words', seen.words + greatest(span.end - greatest(span.start, seen.end), 0),
        'end', greatest(seen.end, span.end)),
    seen -> seen.words)"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BATCH_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find the spans in each row of ``docs`` that match the ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased. A
    match is ``window`` consecutive words of an item, or the whole item if it is shorter. The result has
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by matches) and ``matches`` (each item's matched
    spans, as ``start`` and ``end`` word offsets plus ``item_id``). ``longest_match`` is the word count of
    the longest verbatim overlap of any length, and ``longest_match_start`` is its offset: the earliest
    on ties, or null if there is no overlap.

    Null texts have no words, and a null item ID becomes the empty string. Duplicate documents are each
    reported, duplicate items count once, and an ID with multiple texts gets the spans of all of them.
    Texts and matches may have any length, and either DataFrame may be empty.

    At most about ``broadcast_bytes`` of the benchmark are broadcast at once. A larger benchmark is split
    into chunks, each requiring a separate pass over the corpus.
    """
    texts_df = docs.select("doc_id", F.col("text").cast("string"))
    matches_df = _with_benchmark_matches(
        texts_df, "text", benchmark, window, shard_bytes, broadcast_bytes
    ).select("doc_id", "found.*")
    return matches_df.selectExpr(
        "doc_id",
        "n_words",
        f"{_MATCHED_WORD_COUNT_SQL} AS n_hit",
        "sort_array(matches) AS matches",
        "longest_match",
        "if(longest_match > 0, longest_match_start, NULL) AS longest_match_start",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` reports no matches."""
    matches_df = _with_benchmark_matches(
        nest_columns(docs), "row.text", benchmark, window, BATCH_BYTES, BROADCAST_BYTES
    )
    return unnest_columns(matches_df.filter("size(found.matches) = 0"))


def _with_benchmark_matches(
    df: DataFrame,
    text_col: str,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Add a ``found`` struct column with each row's benchmark match results."""
    if window < 1:
        raise ValueError("The window must be at least one word.")
    items_df = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
    ).distinct()
    total_bytes = items_df.selectExpr(
        "sum(octet_length(item_id) + coalesce(octet_length(text), 0) + 8L)"
    ).first()[0]
    n_chunks = ceil((total_bytes or 1) / broadcast_bytes)
    for chunk_idx in range(n_chunks):
        table = (
            items_df.filter(f"pmod(xxhash64(item_id, text), {n_chunks}) = {chunk_idx}")
            .toArrow()
            .combine_chunks()
        )
        words = split_words(table["text"], NON_ALPHANUMERIC)
        broadcast_items = df.sparkSession.sparkContext.broadcast(
            (table["item_id"].combine_chunks(), *words)
        )
        chunk_result = make_text_udf(
            partial(_search_shard, broadcast_items, window), _MATCH_SCHEMA, shard_bytes
        )(F.col(text_col))
        if not chunk_idx:
            df = df.withColumn("found", chunk_result)
            continue
        combined_df = settle(df, "searched").withColumn("more", chunk_result)
        sort_key = "array({0}.longest_match, -{0}.longest_match_start)"
        best_result = F.expr(
            f"if({sort_key.format('more')} > {sort_key.format('found')}, more, found)"
        )
        merged_result = best_result.withField(
            "matches", F.concat("found.matches", "more.matches")
        )
        df = combined_df.withColumn("found", merged_result).drop("more")
    return df


def _search_shard(benchmark: Broadcast, window: int, texts: pa.Array) -> dict:
    item_ids, *tokenized_items = benchmark.value
    words = split_words(texts, NON_ALPHANUMERIC)
    shard = _ShardIndex(words)
    match_lengths, (item_indices, starts, ends) = shard.search(
        TokenizedTexts(*tokenized_items), window
    )
    span_offsets = np.searchsorted(starts, shard.bounds)
    doc_starts = shard.bounds[offsets_to_row_indices(span_offsets)]
    packed_longest = reduce_rows(
        np.maximum,
        match_lengths << 32 | 0xFFFFFFFF - np.arange(len(match_lengths)),
        shard.bounds,
    )
    return {
        "n_words": words.counts,
        "longest_match": packed_longest >> 32,
        "longest_match_start": (~packed_longest & 0xFFFFFFFF) - shard.bounds[:-1],
        "matches": to_struct_lists(
            span_offsets,
            start=starts - doc_starts,
            end=ends - doc_starts,
            item_id=item_ids.take(item_indices),
        ),
    }


class _ShardIndex:
    """Word-level suffix array over a shard of documents, each terminated by a unique sentinel."""

    def __init__(self, words: TokenizedTexts):
        n_docs = len(words.counts)
        self._vocabulary = words.vocabulary
        self._symbols = (
            np.insert(
                words.ids, words.bounds[1:], len(words.vocabulary) + np.arange(n_docs)
            )
            + 1
        )
        self._suffixes = build_suffix_array(self._symbols)
        self.bounds = words.bounds + np.arange(n_docs + 1)

    def search(
        self, items: TokenizedTexts, window: int
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return the longest match length at each position, and each matched span's item index, start and end.

        The search is vectorized over all item suffixes. Each step narrows their suffix array ranges by
        one more word, up to ``window`` words.
        """
        query_symbols = items.places_in(self._vocabulary) + 1
        remaining = items.remaining()
        item_indices = offsets_to_row_indices(items.bounds)
        min_lengths = np.minimum(items.counts, window)[item_indices]
        active = np.arange(len(query_symbols))
        low, high = np.zeros_like(active), np.full_like(active, len(self._suffixes))
        length_deltas, matches, depth = (
            np.zeros(len(self._suffixes) + 1, np.int64),
            [np.empty((0, 4), np.int64)],
            0,
        )
        while len(active) and depth < window:
            active, low, high = (
                values[remaining[active] > depth] for values in (active, low, high)
            )
            symbol = query_symbols[active + depth]
            low = self._first_at_least(symbol, depth, low, high)
            high = self._first_at_least(symbol + 1, depth, low, high)
            active, low, high, depth = (
                active[low < high],
                low[low < high],
                high[low < high],
                depth + 1,
            )
            # Ranges at one depth are identical or disjoint, so a suffix's match length is the number of ranges covering it.
            length_deltas[distinct(low)] += 1
            length_deltas[distinct(high)] -= 1
            full_matches = np.column_stack(
                (item_indices[active], low, high, min_lengths[active])
            )[min_lengths[active] == depth]
            matches.append(np.unique(full_matches, axis=0))
        match_lengths = np.empty(len(self._suffixes), np.int64)
        match_lengths[self._suffixes] = np.cumsum(length_deltas[:-1])
        if len(active):
            starts, window_counts = self._windows_in_a_row(
                active + item_indices[active], low, high
            )
            match_lengths[starts] += window_counts - 1
        return match_lengths, self._spans(np.concatenate(matches))

    def _windows_in_a_row(
        self, positions: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each window occurrence's start and how many consecutive windows match one item from there.

        ``positions`` are consecutive only within an item. Each window is encoded as one symbol that identifies
        its suffix array range, so a long match costs one sort per doubling of its length, not one search per word.
        """
        range_starts, first_indices = np.unique(low, return_index=True)
        range_sizes = high[first_indices] - range_starts
        starts = self._suffixes[concat_ranges(range_starts, range_sizes)]
        order = np.argsort(starts)
        positions = np.concatenate((starts[order], positions + len(self._suffixes)))
        symbol_indices = sizes_to_offsets(np.minimum(np.diff(positions), 2))
        # Entries that stay negative act as unique separators between runs of consecutive windows.
        symbols = -1 - np.arange(symbol_indices[-1] + 2)
        symbols[symbol_indices] = np.concatenate(
            (np.repeat(range_starts, range_sizes)[order], low)
        )
        return starts[order], longest_match_lengths(
            symbols, *np.split(symbol_indices, [len(starts)])
        )

    def _spans(self, matches: np.ndarray) -> tuple[np.ndarray, ...]:
        """Convert (item, low, high, length) rows to merged spans: item indices, starts and ends, sorted by start.

        Occurrences are merged in batches because many items and many documents may share a passage.
        """
        merged = [np.empty((2, 0), np.int64)]
        for batch_start, batch_end in iter_batch_ranges(
            sizes_to_offsets(matches[:, 2] - matches[:, 1]), _OCCURRENCES_PER_BATCH
        ):
            item_indices, low, high, lengths = matches[batch_start:batch_end].T
            starts = (
                np.repeat(item_indices, high - low) << 32
                | self._suffixes[concat_ranges(low, high - low)]
            )
            merged.append(merge_spans(starts, starts + np.repeat(lengths, high - low)))
        starts, ends = merge_spans(*np.concatenate(merged, axis=1))
        order = np.argsort(starts & 0xFFFFFFFF)
        return starts[order] >> 32, starts[order] & 0xFFFFFFFF, ends[order] & 0xFFFFFFFF

    def _first_at_least(
        self, symbol: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose word at offset ``depth`` is >= ``symbol``."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_below = self._symbols[self._suffixes[mid] + depth] < symbol[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low
