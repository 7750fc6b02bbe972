"""Vectorized tree traversal over a batch of rows. This is the executor-side part of scoring."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-node feature index, threshold, children (right, then left) and value, followed by the tree depth.
# A plain tuple, so that a broadcast tree can be deserialized without this package.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]
TREE_ARRAYS = {
    "feature": np.int16,
    "threshold": np.float64,
    "children": np.int32,
    "value": np.float64,
}
Forests = Mapping[int, Iterable[Tree]]

# Maps trees (iterated only once) and a rows-by-features matrix to one result vector per row.
Kernel = Callable[[Iterable[Tree], np.ndarray], np.ndarray]


def nodes_to_tree(nodes: pa.StructArray, features: Sequence[str]) -> Tree:
    """Convert a stored node list to arrays. Leaves point to themselves, so traversal is branchless."""
    node_ids = pa.array(np.arange(len(nodes), dtype=np.int32))
    feature = pc.index_in(
        nodes.field("feature"), pa.array(features, pa.string())
    ).fill_null(0)
    children = np.column_stack(
        [
            pc.coalesce(nodes.field(side), node_ids)
            for side in ("right_node", "left_node")
        ]
    )
    level, depth = np.zeros(1, np.intp), 0
    while (level := children[level[children[level, 0] != level]].ravel()).size:
        depth += 1
    arrays = (
        feature,
        nodes.field("threshold").fill_null(0),
        children.ravel(),
        nodes.field("node_value").fill_null(0),
    )
    return (*map(np.array, arrays, TREE_ARRAYS.values()), depth)


def evaluate_forests(
    forests: Forests, kernel: Kernel, model_ids: pa.Array, columns: Sequence[pa.Array]
) -> pa.Array:
    """Apply ``kernel`` to each row using its model's trees. Rows whose model is not in ``forests`` get null."""
    matrix = np.empty((len(model_ids), len(columns)))
    for index, column in enumerate(columns):
        matrix[:, index] = column.to_numpy(zero_copy_only=False)
    chunks = [pa.array([], pa.list_(pa.float64()))]
    result_indices = np.full(len(matrix), -1)
    for model_id in forests.keys() & model_ids.unique().to_pylist():
        row_indices = pc.indices_nonzero(pc.equal(model_ids, model_id)).to_numpy()
        results = kernel(forests[model_id], matrix[row_indices])
        result_indices[row_indices] = sum(map(len, chunks)) + np.arange(
            len(row_indices)
        )
        chunks.append(
            pa.ListArray.from_arrays(
                np.arange(len(row_indices) + 1) * results.shape[1], results.ravel()
            )
        )
    return pa.concat_arrays(chunks).take(
        pa.array(result_indices, mask=result_indices < 0)
    )


def tree_values(trees: Iterable[Tree], matrix: np.ndarray) -> np.ndarray:
    """Return each tree's prediction for each row."""
    return np.column_stack([_values(tree, matrix) for tree in trees])


def value_summary(
    trees: Iterable[Tree], matrix: np.ndarray, max_depth: int | None = None
) -> np.ndarray:
    """Return the sum, count, min and max of each row's tree predictions, truncating trees at ``max_depth`` if given."""
    total, count, minimum, maximum = (
        np.full(len(matrix), initial) for initial in (0.0, 0.0, np.inf, -np.inf)
    )
    for tree in trees:
        values = _values(tree, matrix, max_depth)
        total, count = total + values, count + 1
        minimum = np.minimum(minimum, values)
        maximum = np.maximum(maximum, values)
    return np.column_stack([total, count, minimum, maximum])


def path_credits(trees: Iterable[Tree], matrix: np.ndarray) -> np.ndarray:
    """Return each row's feature contributions, with the bias (the summed root values) in the last column.

    A feature's contribution is the total change in node value at its splits along the row's decision paths.
    """
    contributions = np.zeros((len(matrix), matrix.shape[1] + 1))
    row_indices = np.arange(len(matrix))
    for tree in trees:
        feature, _, _, value, _ = tree
        contributions[:, -1] += value[0]
        for node, child in _traverse_levels(tree, matrix):
            contributions[row_indices, feature[node]] += value[child] - value[node]
    return contributions


def _values(tree: Tree, matrix: np.ndarray, max_depth: int | None = None) -> np.ndarray:
    _, _, _, value, _ = tree
    node = np.zeros(len(matrix), np.intp)
    for _, child in islice(_traverse_levels(tree, matrix), max_depth):
        node = child
    return value[node]


def _traverse_levels(
    tree: Tree, matrix: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Advance all rows one level at a time, yielding their current and next node indices."""
    feature, threshold, children, _, depth = tree
    flat_matrix = matrix.ravel()
    row_offsets = np.arange(len(matrix)) * matrix.shape[1]
    node = np.zeros(len(matrix), np.intp)
    for _ in range(depth):
        goes_left = flat_matrix.take(
            row_offsets + feature.take(node)
        ) <= threshold.take(node)
        child = children.take(2 * node + goes_left).astype(np.intp)
        yield node, child
        node = child
