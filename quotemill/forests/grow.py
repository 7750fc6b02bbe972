"""Grow regression trees with exact split thresholds on the examples of a single series."""

from collections.abc import Iterable, Iterator

import numpy as np

from quotemill.forests.settings import ForestSettings


def grow_trees(
    features: np.ndarray,
    target: np.ndarray,
    train_indices: np.ndarray,
    settings: ForestSettings,
    tree_ids: Iterable[int],
) -> Iterator[np.ndarray]:
    """Grow one tree per id on a bootstrap sample of ``train_indices``, given a features-by-rows matrix.

    Yields each tree's prediction for every row.
    """
    indices_by_feature = train_indices[
        np.argsort(features[:, train_indices], axis=1, kind="stable")
    ]
    for tree_id in tree_ids:
        bootstrap_indices = np.random.default_rng([abs(settings.seed), tree_id]).choice(
            train_indices, len(train_indices)
        )
        weight = np.bincount(bootstrap_indices, minlength=len(target)).astype(float)
        sorted_indices = indices_by_feature.compress(
            (weight > 0).take(indices_by_feature).ravel()
        ).reshape(len(features), -1)
        yield _grow_tree(features, target, weight, sorted_indices, settings)


def _grow_tree(
    features: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    sorted_indices: np.ndarray,
    settings: ForestSettings,
) -> np.ndarray:
    """Grow a tree level by level. ``sorted_indices[f]`` holds the sampled rows sorted by leaf, then by feature f."""
    leaf_ids = np.zeros(len(target), np.intp)
    row_indices = np.arange(len(target))
    for depth in range(settings.max_depth + 1):
        leaf_means = np.bincount(leaf_ids, weight * target) / np.bincount(
            leaf_ids, weight
        )
        if depth == settings.max_depth:
            break
        if depth:
            downcast_ids = leaf_ids.astype(np.min_scalar_type(len(leaf_means)))
            sorted_indices = _take_along_rows(
                sorted_indices,
                np.argsort(
                    downcast_ids.take(sorted_indices, mode="wrap"),
                    axis=1,
                    kind="stable",
                ),
            )
        split_feature, threshold = _find_best_splits(
            features,
            weight * (target - leaf_means[leaf_ids]),
            weight,
            leaf_ids,
            sorted_indices,
            settings,
        )
        has_split = threshold < np.inf
        if not has_split.any():
            break
        left_child_ids = np.cumsum(1 + has_split) - 1 - has_split
        leaf_ids = left_child_ids[leaf_ids] + (
            features[split_feature[leaf_ids], row_indices] > threshold[leaf_ids]
        )
    return leaf_means[leaf_ids]


def _find_best_splits(
    features: np.ndarray,
    residual: np.ndarray,
    weight: np.ndarray,
    leaf_ids: np.ndarray,
    sorted_indices: np.ndarray,
    settings: ForestSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the split that most reduces squared error in each leaf. The threshold is infinite if there is none."""
    sorted_leaf_ids = leaf_ids[sorted_indices[0]]
    leaf_weight = np.bincount(leaf_ids, weight)
    leaf_sizes = np.bincount(sorted_leaf_ids)
    leaf_ends = np.cumsum(leaf_sizes)
    rows_right = leaf_ends[sorted_leaf_ids] - 1 - np.arange(len(sorted_leaf_ids))
    meets_min_rows = (
        np.minimum(rows_right, leaf_sizes[sorted_leaf_ids] - rows_right)
        >= settings.min_leaf_rows
    )
    meets_min_rows &= leaf_sizes[sorted_leaf_ids] >= settings.min_split_rows
    values = _take_along_rows(features, sorted_indices)

    # Residuals sum to zero within each leaf, so a single cumulative sum works for all leaves.
    # Pack residuals and weights into complex numbers to gather and sum both in one pass.
    prefix_sums = (residual + 1j * weight).take(sorted_indices, mode="wrap")
    np.cumsum(prefix_sums, axis=1, out=prefix_sums)
    weight_product = np.cumsum(leaf_weight)[sorted_leaf_ids] - prefix_sums.imag
    weight_product *= leaf_weight[sorted_leaf_ids] - weight_product
    weight_product[:, leaf_ends - 1] = 1
    gain = np.square(prefix_sums.real)
    gain /= weight_product
    is_value_boundary = np.append(
        values.ravel()[:-1] < values.ravel()[1:], False
    ).reshape(values.shape)
    gain[~(is_value_boundary & meets_min_rows)] *= 0
    best_gain = gain.max(axis=0)
    best_positions = np.flatnonzero(
        (
            best_gain
            == np.maximum.reduceat(best_gain, leaf_ends - leaf_sizes)[sorted_leaf_ids]
        )
        | np.isnan(best_gain)
    )
    split_position = best_positions[np.searchsorted(best_positions, leaf_ends) - 1]
    split_feature = gain[:, split_position].argmax(axis=0)
    low = values[split_feature, split_position]
    high = values[split_feature, (split_position + 1) % len(sorted_leaf_ids)]
    midpoint = np.where(low / 2 + high / 2 < high, low / 2 + high / 2, low)
    return split_feature, np.where(
        gain[split_feature, split_position] > 0, midpoint, np.inf
    )


def _take_along_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather elements from each matrix row using the corresponding row of ``indices``."""
    return matrix.take(
        indices + np.arange(len(matrix))[:, None] * matrix.shape[1], mode="wrap"
    )
