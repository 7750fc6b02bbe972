"""Convert an externally trained scikit-learn forest to the model registry format."""

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import create_small_dataframe
from quotemill.schema import CSV_HEADERS, NODE_TYPE

_COLUMNS_BY_HEADER = {header: name for name, header in CSV_HEADERS.items()}


class ImportedForest:
    """Adapter that lets a fitted ``RandomForestRegressor`` be passed to ``ModelRegistry.publish``.

    ``features`` accepts column names or CSV headers, and defaults to the names the regressor was fitted with.
    """

    def __init__(
        self, spark: SparkSession, regressor: Any, features: Sequence[str] | None = None
    ):
        self._spark = spark
        self._trees = [estimator.tree_ for estimator in regressor.estimators_]
        self.features = tuple(
            _COLUMNS_BY_HEADER.get(name, name)
            for name in features or regressor.feature_names_in_
        )

    def trees(self) -> DataFrame:
        """Return one row per tree, with columns ``tree_no`` and ``nodes``."""
        tree_rows = enumerate(map(self._nodes, self._trees))
        return create_small_dataframe(
            self._spark, tree_rows, f"tree_no int, nodes array<{NODE_TYPE}>"
        )

    def _nodes(self, tree: Any) -> list[tuple]:
        splits = zip(
            tree.feature,
            _to_double_thresholds(tree.threshold),
            tree.children_left,
            tree.children_right,
        )
        node_stats = zip(
            tree.value.ravel(),
            np.rint(tree.weighted_n_node_samples).astype(int),
            tree.impurity,
        )
        return [
            (
                (None,) * 4
                if left < 0
                else (self.features[feature], threshold, left, right)
            )
            + stats
            for (feature, threshold, left, right), stats in zip(splits, node_stats)
        ]


def _to_double_thresholds(thresholds: np.ndarray) -> np.ndarray:
    """Return the largest doubles routed to the left child, given that scikit-learn rounds inputs to float32."""
    lower = thresholds.astype(np.float32)
    lower = np.where(lower > thresholds, np.nextafter(lower, np.float32("-inf")), lower)
    midpoint = (lower.astype(float) + np.nextafter(lower, np.float32("inf"))) / 2
    return np.where(
        midpoint.astype(np.float32) == lower, midpoint, np.nextafter(midpoint, -np.inf)
    )
