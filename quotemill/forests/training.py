"""Train a single random forest on examples pooled across all series, using the same algorithm at any scale.

Trees are independent, so they are trained in fixed-size groups. Each task then holds the bootstrap weights
for only one group, and groups train concurrently when the dataset is too small to saturate the cluster.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil, isfinite
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.forests import histograms, walk
from quotemill.forests.binning import (
    BinnedDataset,
    BootstrapWeights,
    cast_to_doubles,
    bin_examples,
    replace_non_finite,
    precompute_bootstrap_weights,
)
from quotemill.forests.scoring import NODE_BUDGET, Scorer, StoredModel, require_features
from quotemill.forests.settings import FULL_FOREST, ForestSettings
from quotemill.functions.clock import utc_now
from quotemill.functions.sql import double_literal, with_sql_columns
from quotemill.schema import FEATURES, NODE_TYPE, PREDICTION
from quotemill.workspace import run_concurrently, materialize

# Each task emits partial aggregates for every node its rows reach, so very small tasks only add overhead.
_MIN_TASK_ROWS = 25_000
_MAX_TASK_ROWS = 2_000_000
_MAX_CONCURRENT_GROVES = 16
# The task index is added to the seed, so tree group seeds must be far enough apart not to overlap.
_SEED_STRIDE = 1 << 32


class NoExamplesError(ValueError):
    """Raised when the training set is empty."""


class LabelStats(NamedTuple):
    """Summary statistics of the training labels."""

    rows: int
    mean: float
    low: float
    high: float


class TreeGroup(NamedTuple):
    """A group of ``trees`` as ``histograms.NODE_DTYPE`` arrays, with the per-feature ``thresholds`` their splits index."""

    trees: list[np.ndarray]
    thresholds: list[np.ndarray]

    def importances(self) -> np.ndarray:
        """Return each feature's normalized impurity reduction, weighting all trees that split equally."""
        num_features = len(self.thresholds)
        gains = (
            np.bincount(tree["feature"], tree["gain"] * tree["count"], num_features)
            for tree in self.trees
        )
        return _normalize_gains(sum(map(_normalize_gains, gains)))

    def stored(self, features: Sequence[str]) -> Iterator[pa.StructArray]:
        """Yield each tree's nodes in the model registry format."""
        offsets = np.cumsum([0, *map(len, self.thresholds)])
        flat_thresholds = np.concatenate([*self.thresholds, [0.0]])
        for tree in self.trees:
            is_leaf = histograms.is_leaf(tree)
            left = tree["left"].astype(np.int32)
            fields = {
                "feature": pa.array(features).take(
                    pa.array(tree["feature"], mask=is_leaf)
                ),
                "threshold": pa.array(
                    flat_thresholds[
                        offsets[tree["feature"]] + np.where(is_leaf, 0, tree["cut"])
                    ],
                    mask=is_leaf,
                ),
                "left_node": pa.array(left, mask=is_leaf),
                "right_node": pa.array(left + 1, mask=is_leaf),
                "node_value": histograms.node_means(tree),
                "sample_count": tree["count"].astype(np.int64),
                "impurity": np.maximum(
                    histograms.variance(tree["count"], tree["moments"]), 0
                ),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class FittedForest:
    """A trained, unpublished forest. It is broadcast for scoring only if it has at most ``node_budget`` nodes."""

    spark: SparkSession
    features: tuple[str, ...]
    labels: LabelStats
    groves: tuple[TreeGroup, ...]
    node_budget: int = NODE_BUDGET

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add a prediction column to ``df``, which must contain all of the forest's feature columns."""
        require_features(df, self.features)
        if (
            sum(len(tree) for group in self.groves for tree in group.trees)
            <= self.node_budget
        ):
            scored_df = df.withColumn(
                "_mean", self._mean(F.array(cast_to_doubles(self.features)))
            )
        else:
            scored_df = self._scorer.predict_by_model(df, "_mean", model_id="0L")
        # Floating-point error can push the mean of identical labels just outside the label range.
        clamped = f"least(greatest(_mean, {double_literal(self.labels.low)}), {double_literal(self.labels.high)})"
        return with_sql_columns(scored_df, **{output_col: clamped}).drop("_mean")

    def importances(self) -> list[tuple[str, float]]:
        """Return normalized feature importances in descending order. They are uniform if no tree splits."""
        gains = sum(len(group.trees) * group.importances() for group in self.groves)
        normalized = (
            (gains / gains.sum()).tolist()
            if gains.any()
            else [1 / len(gains)] * len(gains)
        )
        return sorted(
            zip(self.features, normalized), key=lambda pair: (-pair[1], pair[0])
        )

    def trees(self) -> DataFrame:
        """Return one row per tree, with ``tree_no`` and ``nodes`` in the model registry format."""
        node_lists = pa.chunked_array(
            [
                pa.ListArray.from_arrays([0, len(nodes)], nodes)
                for nodes in self._stored()
            ]
        )
        table = pa.table(
            {"tree_no": np.arange(len(node_lists), dtype=np.int32), "nodes": node_lists}
        )
        return self.spark.createDataFrame(
            table, f"tree_no int, nodes array<{NODE_TYPE}>"
        )

    def _stored(self) -> Iterator[pa.StructArray]:
        return (nodes for group in self.groves for nodes in group.stored(self.features))

    @cached_property
    def _mean(self) -> Callable[..., Column]:
        broadcast_trees = self.spark.sparkContext.broadcast(
            [walk.nodes_to_tree(nodes, self.features) for nodes in self._stored()]
        )

        # A single array column is cheaper to transfer to Python than one column per feature.
        @F.arrow_udf("double")
        def predict_mean(features: pa.Array) -> pa.Array:
            summary = walk.value_summary(
                broadcast_trees.value,
                replace_non_finite(features.flatten()).reshape(len(features), -1),
            )
            return pa.array(summary[:, 0] / summary[:, 1])

        return predict_mean

    @cached_property
    def _scorer(self) -> Scorer:
        trees_df = materialize(
            self.trees().selectExpr(
                "bigint(tree_no) AS tree_id", "0L AS model_id", "nodes"
            ),
            "trees",
        )
        node_counts = dict(
            trees_df.selectExpr("tree_id", "size(nodes.left_node)").collect()
        )
        return Scorer(
            [StoredModel(0, utc_now(), list(self.features), node_counts)],
            trees_df,
            self.node_budget,
        )


class Trainer:
    """Context manager for fitting multiple forests on all rows of ``train``. See ``fit_forest``.

    Binning and bootstrap sampling for the first tree group run once and are reused by every fit.
    """

    def __init__(
        self,
        train: DataFrame,
        settings: ForestSettings = FULL_FOREST,
        features: Sequence[str] = FEATURES,
        label: str = "target",
        identity: Sequence[str] = ("ticker", "bar_date"),
        bootstrap_weights: BootstrapWeights | None = None,
    ):
        require_features(train, features)
        *summary, labelled_count = train.agg(
            F.count("*"), F.avg(label), F.min(label), F.max(label), F.count(label)
        ).first()
        self._labels = label_stats = LabelStats(*summary)
        if not label_stats.rows:
            raise NoExamplesError("There are no train examples.")
        if labelled_count < label_stats.rows or not (
            isfinite(label_stats.low) and isfinite(label_stats.high)
        ):
            raise ValueError("Every train example needs a finite label.")
        self._spark = train.sparkSession
        self._settings = settings
        self._features = tuple(features)
        self._examples = (train, features, label, identity)
        self._cores = self._spark.sparkContext.defaultParallelism
        self._tasks = _task_count(self._cores, label_stats.rows)
        self._drawn = bootstrap_weights

    def __enter__(self) -> "Trainer":
        self._first = self._binned(0)
        return self

    def __exit__(self, *_) -> None:
        self._first.pieces.unpersist()

    def fit(
        self,
        features: Sequence[str] | None = None,
        max_depth: int | None = None,
        min_leaf_rows: int | None = None,
    ) -> FittedForest:
        """Fit a forest. Any arguments given override the trainer's features and settings."""
        overrides = {"max_depth": max_depth, "min_leaf_rows": min_leaf_rows}
        settings = replace(
            self._settings,
            **{name: value for name, value in overrides.items() if value is not None},
        )
        features = self._features if features is None else tuple(features)
        feature_indices = [self._features.index(name) for name in features]

        def fit_group(group_index: int) -> TreeGroup:
            binned = self._binned(group_index) if group_index else self._first
            try:
                trees = histograms.grow_tree_group(
                    binned, feature_indices, settings.max_depth, settings.min_leaf_rows
                )
            finally:
                if group_index:
                    binned.pieces.unpersist()
            return TreeGroup(
                trees, [binned.thresholds[index] for index in feature_indices]
            )

        num_groups = ceil(settings.trees / settings.grove_trees)
        concurrency = min(
            num_groups, ceil(self._cores / self._tasks), _MAX_CONCURRENT_GROVES
        )
        groups = run_concurrently(
            self._spark, fit_group, range(num_groups), concurrency
        )
        return FittedForest(self._spark, features, self._labels, tuple(groups))

    def _binned(self, group_index: int) -> BinnedDataset:
        settings = self._settings
        num_trees = min(
            settings.grove_trees, settings.trees - group_index * settings.grove_trees
        )
        seed = settings.seed + group_index * _SEED_STRIDE
        bootstrap_weights = None if group_index else self._drawn
        return bin_examples(
            *self._examples,
            self._labels.rows,
            self._tasks,
            settings.max_bins,
            num_trees,
            seed,
            bootstrap_weights,
        )


def fit_forest(
    train: DataFrame,
    settings: ForestSettings = FULL_FOREST,
    features: Sequence[str] = FEATURES,
    label: str = "target",
    identity: Sequence[str] = ("ticker", "bar_date"),
    bootstrap_weights: BootstrapWeights | None = None,
) -> FittedForest:
    """Fit a forest on all rows of ``train``, which is scanned more than once and should be materialized.

    Bootstrap weights depend on row position. Positioning rows by the unique key ``identity`` makes
    the forest independent of the input's physical layout and deterministic across task retries.
    ``bootstrap_weights`` must come from ``shared_draws`` with the same settings and does not affect the result.
    """
    with Trainer(
        train, settings, features, label, identity, bootstrap_weights
    ) as trainer:
        return trainer.fit()


@contextmanager
def shared_draws(
    spark: SparkSession, sizes: Sequence[int], settings: ForestSettings
) -> Iterator[BootstrapWeights]:
    """Precompute the first tree group's bootstrap weights for reuse across fits with row counts ``sizes``."""
    task_counts = [
        _task_count(spark.sparkContext.defaultParallelism, num_rows)
        for num_rows in sizes
    ]
    rows_per_task = max(
        num_rows / num_tasks for num_rows, num_tasks in zip(sizes, task_counts)
    )
    bootstrap_weights = precompute_bootstrap_weights(
        spark,
        max(task_counts),
        rows_per_task,
        min(settings.trees, settings.grove_trees),
        settings.seed,
    )
    try:
        yield bootstrap_weights
    finally:
        bootstrap_weights.pieces.unpersist()


def _task_count(num_cores: int, num_rows: int) -> int:
    return max(
        min(num_cores, ceil(num_rows / _MIN_TASK_ROWS)), ceil(num_rows / _MAX_TASK_ROWS)
    )


def _normalize_gains(gains: np.ndarray) -> np.ndarray:
    return gains / gains.sum() if gains.any() else gains
