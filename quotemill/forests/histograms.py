"""Level-wise tree training: tasks build label histograms by node, feature and bin, and a shuffle merges them.

Each tree level takes one pass regardless of its node count. Only the rows sampled for the tree are aggregated, and
only non-empty histogram cells are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotemill.forests.binning import (
    BinnedDataset,
    BinnedPartition,
    max_bin_count,
    read_binned_partition,
)

_SPLIT_RULE_FIELDS = [("feature", int), ("cut", int), ("gain", float)]
# ``moments`` packs the label sum and sum of squares into one complex number, so a single addition updates both.
# A node's right child is at ``left + 1``. A leaf's ``left`` points to itself, and its ``cut`` exceeds every bin.
NODE_DTYPE = np.dtype(
    [*_SPLIT_RULE_FIELDS, ("left", int), ("count", float), ("moments", complex)]
)
_SPLIT_DTYPE = np.dtype(
    [*_SPLIT_RULE_FIELDS, ("count", float, 3), ("moments", complex, 3)]
)
_LEAF_SENTINEL = np.iinfo(int).max
_HISTOGRAM_SCHEMA = "tree bigint, block bigint, share bigint, cells binary, counts binary, moments binary"
_BEST_SPLITS_SCHEMA = "tree bigint, block bigint, splits binary, kept array<bigint>, counts binary, moments binary"

# Number of nodes whose histograms are shuffled together. Must be even so that siblings share a block.
_NODES_PER_BLOCK = 64
# Trees are batched into one pass up to this many nodes to split, which bounds the shuffle size on disk.
_NODES_PER_PASS = 10_240
# Rows per vectorized operation, small enough to fit in the CPU cache.
_ROWS_PER_BATCH = 16_384
# The equivalent batch size for operations on byte arrays.
_BYTE_STEP_ROWS = 8 * _ROWS_PER_BATCH
# Up to this depth, the node indices of any tree fit in one byte.
_TOP_LEVELS = 7
# Cache a node's histogram for one level if it has at least this count and fraction of its tree's samples. The larger
# child's histogram is then the parent's minus the sibling's. The fraction bounds the cache for any dataset size.
_MIN_CACHED_NODE_SAMPLES = 50_000
_MIN_CACHED_NODE_FRACTION = 1 / 32
# Histogram subtraction loses too much precision when the result is below this fraction of the original sum of squares.
_MIN_REMAINDER = 1e-4

# Counts and moments, indexed by feature, then node (if there are several), then bin.
Histogram = tuple[np.ndarray, np.ndarray]


class _PartialTree(NamedTuple):
    """A partially grown tree. Its last level starts at node ``first``; later fields have one entry per node in it."""

    nodes: np.ndarray
    first: int
    is_open: np.ndarray
    is_summed: np.ndarray
    squares_taken_from: np.ndarray


def grow_tree_group(
    binned: BinnedDataset, columns: Sequence[int], max_depth: int, min_leaf_rows: int
) -> list[np.ndarray]:
    """Grow trees on the features at indices ``columns`` and return each tree's nodes in level order."""
    root_mask = np.ones(1, bool)
    trees = [
        _PartialTree(_make_leaves(0, 1), 0, root_mask, root_mask, np.zeros(1))
        for _ in range(binned.trees)
    ]
    parents: list[dict[int, Histogram]] = [{} for _ in trees]
    for depth in range(max(max_depth, 1)):
        if not any(tree.is_open.any() for tree in trees):
            break
        trees_per_pass = max(
            _NODES_PER_PASS // max(len(tree.is_open) for tree in trees), 1
        )
        for batch in (
            slice(start, start + trees_per_pass)
            for start in range(0, len(trees), trees_per_pass)
        ):
            should_cache = depth + 1 < max_depth
            results = _find_level_splits(
                binned,
                columns,
                batch,
                trees[batch],
                parents[batch],
                depth,
                min_leaf_rows,
                should_cache,
            )
            trees[batch], parents[batch] = zip(
                *(
                    _add_tree_level(*level, max_depth > 0)
                    for level in zip(trees[batch], *results)
                )
            )
    return [_prune_redundant_splits(tree.nodes) for tree in trees]


def node_means(nodes: np.ndarray) -> np.ndarray:
    """Return each node's mean label, or 0 if its tree has no samples."""
    return nodes["moments"].real / np.maximum(nodes["count"], 1)


def variance(count: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Compute the population variance of the labels from their count and moments."""
    count = np.maximum(count, 1)
    with np.errstate(all="ignore"):
        return (moments.imag - moments.real * moments.real / count) / count


def is_leaf(nodes: np.ndarray) -> np.ndarray:
    return nodes["cut"] == _LEAF_SENTINEL


def _find_level_splits(
    binned: BinnedDataset,
    columns: Sequence[int],
    tree_slice: slice,
    trees: Sequence[_PartialTree],
    parents: Sequence[dict[int, Histogram]],
    depth: int,
    min_leaf_rows: int,
    keep: bool,
) -> tuple[list[np.ndarray], list[dict[int, Histogram]]]:
    """Return the best split per node in each tree's last level and, if ``keep`` is set, large nodes' histograms.

    ``tree_slice`` gives the indices of ``trees`` within their tree group.
    """
    sc = binned.pieces.sparkSession.sparkContext
    thresholds = binned.thresholds
    num_bins = max_bin_count(thresholds)
    # Broadcast plain tuples so they can be deserialized without this package.
    trees_broadcast = sc.broadcast(list(map(tuple, trees)))
    parents_broadcast = sc.broadcast(parents)

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition = read_binned_partition(batches, thresholds, columns)
        for tree_index, (tree, sample_weights) in enumerate(
            zip(
                map(_PartialTree._make, trees_broadcast.value),
                partition.draws[tree_slice],
            )
        ):
            for block, (counts, moments) in _build_block_histograms(
                partition, sample_weights, tree, depth, num_bins
            ):
                cells = np.flatnonzero(counts).astype(np.int32)
                sparse_histogram = {
                    "cells": cells,
                    "counts": counts.take(cells),
                    "moments": moments.take(cells),
                }
                yield _row(
                    {"tree": tree_index, "block": block, "share": partition.number},
                    sparse_histogram,
                )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        for (tree_index, block), partial_histograms in groupby(
            rows, itemgetter("tree", "block")
        ):
            tree, start = (
                _PartialTree(*trees_broadcast.value[tree_index]),
                block * _NODES_PER_BLOCK,
            )
            nodes = tree.nodes[tree.first + start :][:_NODES_PER_BLOCK]
            block_parents = {
                offset - start: histogram
                for offset, histogram in parents_broadcast.value[tree_index].items()
            }
            counts, moments = _merge_histograms(
                partial_histograms, (len(columns), len(nodes), num_bins), block_parents
            )
            if depth == 0:
                nodes = _make_root(
                    counts,
                    moments,
                    np.argmax([len(thresholds[column]) > 0 for column in columns]),
                )
            splits = _find_best_splits(nodes, counts, moments, min_leaf_rows)
            cached_offsets = np.flatnonzero(
                keep
                & (
                    nodes["count"]
                    >= max(
                        _MIN_CACHED_NODE_SAMPLES,
                        _MIN_CACHED_NODE_FRACTION * tree.nodes["count"][0],
                    )
                )
            )
            result = {
                "splits": splits,
                "counts": counts[:, cached_offsets],
                "moments": moments[:, cached_offsets],
            }
            yield _row({"tree": tree_index, "block": block}, result).add_column(
                3, "kept", pa.array([cached_offsets])
            )

    num_blocks = sum(-(-len(tree.is_open) // _NODES_PER_BLOCK) for tree in trees)
    num_partitions = min(
        num_blocks,
        max(binned.shares, min(sc.defaultParallelism, num_blocks // len(trees))),
    )
    histograms_df = binned.pieces.mapInArrow(
        build_partial_histograms, _HISTOGRAM_SCHEMA
    ).repartition(num_partitions, "tree", "block")
    best_splits_df = histograms_df.sortWithinPartitions(
        "tree", "block", "share"
    ).mapInArrow(select_splits, _BEST_SPLITS_SCHEMA)
    try:
        split_rows = best_splits_df.collect()
        best_splits_df.rdd.cleanShuffleDependencies()
    finally:
        trees_broadcast.destroy()
        parents_broadcast.destroy()

    splits = [np.zeros(len(tree.is_open), _SPLIT_DTYPE) for tree in trees]
    cached_histograms = [{} for _ in trees]
    for row in split_rows:
        start, shape = row.block * _NODES_PER_BLOCK, (
            len(columns),
            len(row.kept),
            num_bins,
        )
        splits[row.tree][start : start + _NODES_PER_BLOCK] = np.frombuffer(
            row.splits, _SPLIT_DTYPE
        )
        counts, moments = np.frombuffer(row.counts).reshape(shape), np.frombuffer(
            row.moments, complex
        ).reshape(shape)
        cached_histograms[row.tree] |= {
            start + offset: (counts[:, i], moments[:, i])
            for i, offset in enumerate(row.kept)
        }
    return splits, cached_histograms


def _row(keys: dict[str, int], arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [keys | {name: array.tobytes() for name, array in arrays.items()}]
    )


def _route_rows_to_nodes(
    share: BinnedPartition, sample_weights: np.ndarray, tree: _PartialTree, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of sampled rows that reach a node to be aggregated, and that node's offset in its level."""
    feature, cut, left = (
        tree.nodes[name].copy() for name in ("feature", "cut", "left")
    )
    needs_aggregation = np.append(np.zeros(tree.first, bool), tree.is_summed)
    flat_bins = share.bins.ravel()
    top_rules = list(
        zip(*(field[: 2 << _TOP_LEVELS].tolist() for field in (feature, cut, left)))
    )
    routed_batches = [(np.zeros(0, np.int32), np.zeros(0, np.int32))]
    column_starts = feature * len(sample_weights)
    for start in range(
        0, len(sample_weights) if needs_aggregation.any() else 0, _BYTE_STEP_ROWS
    ):
        batch = slice(start, start + _BYTE_STEP_ROWS)
        sampled = np.flatnonzero(sample_weights[batch] > 0)
        node = (
            _traverse_top_levels(
                share.bins[:, batch], top_rules, min(depth, _TOP_LEVELS)
            )
            .take(sampled)
            .astype(int)
        )
        rows = start + sampled
        for _ in range(_TOP_LEVELS, depth):
            node = left.take(node) + (
                flat_bins.take(rows + column_starts.take(node)) > cut.take(node)
            )
        selected = np.flatnonzero(needs_aggregation.take(node))
        routed_batches.append(
            (
                rows.take(selected).astype(np.int32),
                (node.take(selected) - tree.first).astype(np.int32),
            )
        )
    return tuple(map(np.concatenate, zip(*routed_batches)))


def _traverse_top_levels(
    bins: np.ndarray, rules: Sequence[tuple[int, int, int]], levels: int, node: int = 0
) -> np.ndarray:
    """Return each row's node after descending ``levels`` from ``node``, using (feature, cut, left child) ``rules``.

    With few nodes, comparing a whole column per node is faster than looking up the split feature per row.
    """
    feature, cut, left = rules[node]
    if not levels or left == node:
        return np.full(bins.shape[1], node, np.uint8)
    left_nodes, right_nodes = (
        _traverse_top_levels(bins, rules, levels - 1, child)
        for child in (left, left + 1)
    )
    return left_nodes + (bins[feature] > cut).view(np.uint8) * (
        right_nodes - left_nodes
    )


def _build_block_histograms(
    share: BinnedPartition,
    sample_weights: np.ndarray,
    tree: _PartialTree,
    depth: int,
    num_bins: int,
) -> Iterator[tuple[int, Histogram]]:
    """Yield a partition's histogram for each block in the tree's last level that its rows reach."""
    rows, node_offsets = _route_rows_to_nodes(share, sample_weights, tree, depth)
    block_sizes = [len(rows)]
    if len(tree.is_open) > _NODES_PER_BLOCK:
        block_ids = (node_offsets // _NODES_PER_BLOCK).astype(
            np.min_scalar_type(len(tree.is_open) // _NODES_PER_BLOCK)
        )
        order = np.argsort(block_ids, kind="stable")
        rows = rows.take(order)
        node_offsets = node_offsets.take(order) % _NODES_PER_BLOCK
        block_sizes = np.bincount(block_ids)
    block_ends = np.cumsum(block_sizes)
    for block in np.flatnonzero(block_sizes).tolist():
        block_slice = slice(block_ends[block] - block_sizes[block], block_ends[block])
        num_nodes = min(_NODES_PER_BLOCK, len(tree.is_open) - block * _NODES_PER_BLOCK)
        yield block, _build_histogram(
            share,
            sample_weights,
            rows[block_slice],
            node_offsets[block_slice],
            num_nodes,
            num_bins,
        )


def _build_histogram(
    share: BinnedPartition,
    sample_weights: np.ndarray,
    rows: np.ndarray,
    places: np.ndarray,
    nodes: int,
    num_bins: int,
) -> Histogram:
    shape = (len(share.bins), nodes * num_bins)
    counts = np.zeros(shape, np.int32)
    moments = np.zeros(shape, complex)
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch_rows, cell_offsets = (
            array[start : start + _ROWS_PER_BATCH].astype(int)
            for array in (rows, places)
        )
        cell_offsets *= num_bins
        weights = sample_weights.take(batch_rows).astype(np.int32)
        labels = share.labels.take(batch_rows)
        row_moments = np.empty(len(batch_rows), complex)
        row_moments.real = weights * labels
        row_moments.imag = row_moments.real * labels
        for feature, column in enumerate(share.bins):
            cells = cell_offsets + column.take(batch_rows)
            np.add.at(counts[feature], cells, weights)
            np.add.at(moments[feature], cells, row_moments)
    return counts, moments


def _merge_histograms(
    parts: Iterable[dict], shape: tuple[int, int, int], parents: dict[int, Histogram]
) -> Histogram:
    """Merge a block's histograms across partitions. Nodes in ``parents`` are computed as parent minus sibling."""
    counts = np.zeros(shape)
    moments = np.zeros(shape, complex)
    for part in parts:
        cells = np.frombuffer(part["cells"], np.int32).astype(int)
        np.add.at(
            counts.ravel(), cells, np.frombuffer(part["counts"], np.int32).astype(float)
        )
        np.add.at(moments.ravel(), cells, np.frombuffer(part["moments"], complex))
    for offset in parents.keys() & range(shape[1]):
        parent_counts, parent_moments = parents[offset]
        counts[:, offset] = parent_counts - counts[:, offset ^ 1]
        moments[:, offset] = np.where(
            counts[:, offset], parent_moments - moments[:, offset ^ 1], 0
        )
    return counts, moments


def _make_root(counts: np.ndarray, moments: np.ndarray, feature: int) -> np.ndarray:
    root = _make_leaves(0, 1)
    for name, bin_totals in (
        ("count", counts[feature, 0]),
        ("moments", moments[feature, 0]),
    ):
        root[name] = bin_totals[0] + (bin_totals.cumsum()[-1] - bin_totals[0])
    return root


def _find_best_splits(
    nodes: np.ndarray, counts: np.ndarray, moments: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return each node's highest-gain split (the first on ties), with statistics for the node and both children."""
    splits = np.zeros(len(nodes), _SPLIT_DTYPE)
    splits["count"][:, 0], splits["moments"][:, 0] = nodes["count"], nodes["moments"]
    for offset, impurity in enumerate(variance(nodes["count"], nodes["moments"])):
        cum_counts = counts[:, offset].cumsum(axis=1)
        cum_moments = moments[:, offset].cumsum(axis=1)
        total = cum_counts[0, -1]
        feature, cut = np.nonzero(
            (counts[:, offset] > 0)
            & (cum_counts >= min_leaf_rows)
            & (cum_counts <= total - min_leaf_rows)
        )
        if len(cut):
            left_counts = cum_counts[feature, cut]
            left_moments = cum_moments[feature, cut]
            right_counts = total - left_counts
            right_moments = cum_moments[feature, -1] - left_moments
            gains = (
                impurity
                - left_counts / total * variance(left_counts, left_moments)
                - right_counts / total * variance(right_counts, right_moments)
            )
            best, split = gains.argmax(), splits[offset]
            split["feature"], split["cut"], split["gain"] = (
                feature[best],
                cut[best],
                gains[best],
            )
            split["count"][1:], split["moments"][1:] = (
                left_counts[best],
                right_counts[best],
            ), (left_moments[best], right_moments[best])
    return splits


def _add_tree_level(
    tree: _PartialTree,
    splits: np.ndarray,
    cached_histograms: dict[int, Histogram],
    can_split: bool,
) -> tuple[_PartialTree, dict[int, Histogram]]:
    """Return the tree with one more level, and the parent histogram for each new node that will use subtraction."""
    nodes = tree.nodes.copy()
    if tree.first == 0:
        nodes["count"], nodes["moments"] = (
            splits["count"][:, 0],
            splits["moments"][:, 0],
        )
    split_offsets = np.flatnonzero(can_split & tree.is_open & ~(splits["gain"] <= 0))
    for name in ("feature", "cut", "gain"):
        nodes[name][tree.first + split_offsets] = splits[name][split_offsets]
    children = _make_leaves(len(nodes), 2 * len(split_offsets))
    nodes["left"][tree.first + split_offsets] = children["left"][::2]
    for name in ("count", "moments"):
        children[name] = splits[name][split_offsets, 1:].ravel()

    is_open = ~(
        np.abs(variance(children["count"], children["moments"])) < np.finfo(float).eps
    )
    needs_aggregation = is_open.copy()
    source_sum_squares = np.zeros(len(children))
    parents = {}
    for pair in np.flatnonzero(
        np.isin(split_offsets, list(cached_histograms))
    ).tolist():
        offset = split_offsets[pair]
        larger_child = 2 * pair + int(
            children["count"][2 * pair : 2 * pair + 2].argmax()
        )
        sum_squares = max(
            tree.squares_taken_from[offset], splits["moments"][offset, 0].imag
        )
        if (
            is_open[larger_child]
            and children["moments"][larger_child].imag > _MIN_REMAINDER * sum_squares
        ):
            needs_aggregation[larger_child], needs_aggregation[larger_child ^ 1] = (
                False,
                True,
            )
            source_sum_squares[larger_child], parents[larger_child] = (
                sum_squares,
                cached_histograms[offset],
            )
    return (
        _PartialTree(
            np.concatenate([nodes, children]),
            len(nodes),
            is_open,
            needs_aggregation,
            source_sum_squares,
        ),
        parents,
    )


def _make_leaves(start_index: int, count: int) -> np.ndarray:
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["left"], nodes["cut"] = start_index + np.arange(count), _LEAF_SENTINEL
    return nodes


def _prune_redundant_splits(nodes: np.ndarray) -> np.ndarray:
    """Prune splits whose two leaves have the same value, since their apparent gain is only rounding error."""
    nodes, values, keep_mask = (
        nodes.copy(),
        node_means(nodes),
        np.ones(len(nodes), bool),
    )
    while True:
        leaf_mask = is_leaf(nodes)
        internal = np.flatnonzero(~leaf_mask)
        left = nodes["left"][internal]
        is_redundant = (
            leaf_mask[left] & leaf_mask[left + 1] & (values[left] == values[left + 1])
        )
        if not is_redundant.any():
            nodes["left"] = (keep_mask.cumsum() - 1)[nodes["left"]]
            return nodes[keep_mask]
        internal = internal[is_redundant]
        left = left[is_redundant]
        keep_mask[left], keep_mask[left + 1], values[internal] = (
            False,
            False,
            values[left],
        )
        nodes["left"][internal], nodes["cut"][internal], nodes["gain"][internal] = (
            internal,
            _LEAF_SENTINEL,
            0,
        )
