"""Model registry that stores uploaded and locally trained forests in one open, tabular format."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotemill.folder import Folder
from quotemill.forests.importance import split_importances
from quotemill.forests.importing import ImportedForest
from quotemill.forests.scoring import NODE_BUDGET, Scorer, StoredModel
from quotemill.forests.training import FittedForest
from quotemill.functions.clock import timestamp, utc_now
from quotemill.functions.sql import create_small_dataframe, string_array_literal
from quotemill.schema import TABLE_SCHEMAS
from quotemill.sources.parquet import read_table


class ModelRegistry:
    """Registry backed by the ``model_versions.parquet`` and ``forest_trees.parquet`` tables under ``path``.

    A model is registered once it appears in both tables. The latest model is served; earlier versions
    remain available. Concurrent publishers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, node_budget: int = NODE_BUDGET):
        self._spark = spark
        self._node_budget = node_budget
        self._serving: Scorer | None = None
        self.path = path

    def stored(self) -> list[StoredModel]:
        """Return the stored models, oldest first. Only their feature lists and tree sizes are collected."""
        return self._with_trees(
            self._table("model_versions").orderBy("uploaded_at", "model_id").collect()
        )

    def newest(self) -> Scorer:
        """Return a scorer for the latest model. Only its trees are read, and only if the cached scorer is stale."""
        versions_df = self._table("model_versions").orderBy(
            ["uploaded_at", "model_id"], ascending=False
        )
        models = []
        while not models and (version := versions_df.first()):
            if self._serving and [model[:3] for model in self._serving.models] == [
                version
            ]:
                return self._serving
            models = self._with_trees([version])
            versions_df = versions_df.filter(f"model_id != {version.model_id}L")
        self._serving = Scorer(models, self._table("forest_trees"), self._node_budget)
        return self._serving

    def all(self) -> Scorer:
        """Return a scorer covering all stored models."""
        return Scorer(self.stored(), self._table("forest_trees"), self._node_budget)

    def publish(self, forest: FittedForest | ImportedForest) -> int:
        """Stage and activate ``forest``, and return its model id. An interrupted publish changes no model."""
        model_id = self.stage(forest)
        self.activate(model_id, forest.features)
        return model_id

    def stage(self, forest: FittedForest | ImportedForest) -> int:
        """Write the trees under a new model id and return it. The model is not visible until activated."""
        existing_df = self._table("model_versions").unionByName(
            self._table("forest_trees"), allowMissingColumns=True
        )
        model_id, tree_id = existing_df.selectExpr(
            "coalesce(max(model_id), 0) + 1", "coalesce(max(tree_id), 0) + 1"
        ).first()
        trees_df = forest.trees().selectExpr(
            f"{tree_id}L + tree_no AS tree_id", f"{model_id}L AS model_id", "nodes"
        )
        self._append("forest_trees", trees_df)
        return model_id

    def activate(self, model_id: int, features: Sequence[str]) -> None:
        """Activate a staged model by writing its version row as a single file. No-op if the row already exists."""
        versions_df = self._table("model_versions")
        is_active, last_uploaded_at = versions_df.selectExpr(
            f"any(model_id = {model_id}L)", "max(uploaded_at)"
        ).first()
        if not is_active:
            uploaded_at = (
                max(utc_now(), last_uploaded_at + timedelta(microseconds=1))
                if last_uploaded_at
                else utc_now()
            )
            new_version_df = self._spark.range(1, numPartitions=1).selectExpr(
                f"{model_id}L AS model_id",
                f"{timestamp(uploaded_at)} AS uploaded_at",
                f"{string_array_literal(features)} AS feature_names",
            )
            self._append("model_versions", new_version_df)

    def copy_to(self, path: str) -> "ModelRegistry":
        """Copy all models to a new registry at ``path`` and return it."""
        for table in ("forest_trees", "model_versions"):
            self._table(table).write.parquet(f"{path}/{table}.parquet")
        return ModelRegistry(self._spark, path, self._node_budget)

    def importances(self) -> DataFrame:
        """Rank each model's features by how much their splits reduce the training error."""
        return split_importances(
            self._table("model_versions"), self._table("forest_trees")
        )

    def _with_trees(self, versions: Sequence[Row]) -> list[StoredModel]:
        tree_sizes: dict[int, dict[int, int]] = {}
        trees_df = self._table("forest_trees").filter(
            F.col("model_id").isin([version.model_id for version in versions])
        )
        for model_id, tree_id, num_nodes in trees_df.selectExpr(
            "model_id", "tree_id", "size(nodes.left_node)"
        ).collect():
            tree_sizes.setdefault(model_id, {})[tree_id] = num_nodes
        return [
            StoredModel(*version, tree_sizes[version.model_id])
            for version in versions
            if version.model_id in tree_sizes
        ]

    def _table(self, table: str) -> DataFrame:
        path = f"{self.path}/{table}.parquet"
        if Folder(self._spark, path).exists():
            return read_table(self._spark, path, table)
        return create_small_dataframe(self._spark, [], TABLE_SCHEMAS[table])

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.path}/{table}.parquet")
