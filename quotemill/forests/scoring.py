"""Score DataFrames with stored forests."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from functools import cached_property, partial
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.forests import walk
from quotemill.forests.tree_files import write_tree_files
from quotemill.functions.clock import timestamp
from quotemill.functions.sql import with_sql_columns, quoted
from quotemill.schema import PREDICTION
from quotemill.workspace import lasting_scratch

# Maximum number of nodes to broadcast or hold in one task (about 100 MB).
NODE_BUDGET = 4_000_000
# Values per block of rows, sized so that traversing a large forest far outweighs the cost of reading it.
_BLOCK_VALUES = 4_000_000


class MissingFeatureError(ValueError):
    """The input is missing a column that the model was trained on."""


class StoredModel(NamedTuple):
    """Metadata and tree sizes for a stored forest."""

    model_id: int
    uploaded_at: datetime
    features: list[str]
    tree_sizes: dict[int, int]

    @property
    def nodes(self) -> int:
        return sum(self.tree_sizes.values())


def require_features(df: DataFrame, features: Iterable[str]) -> None:
    """Raise ``MissingFeatureError`` listing any ``features`` that are missing from ``df``."""
    columns = set(df.columns)
    if missing := [name for name in features if name not in columns]:
        raise MissingFeatureError(
            f"The input lacks model features: {', '.join(missing)}."
        )


class Scorer:
    """Scores rows with ``models`` (ordered oldest first), whose trees are stored in ``trees``.

    Scoring preserves partitioning and row order. Forests within ``node_budget`` are broadcast. Larger
    ones are never collected: for each large block of rows, a task reads them from shared storage in
    chunks of about ``node_budget`` nodes.
    Unless noted otherwise, methods use the latest model and return no rows if there is none.
    """

    def __init__(
        self,
        models: Sequence[StoredModel],
        trees: DataFrame,
        node_budget: int = NODE_BUDGET,
    ):
        self.models = list(models)
        self.features = list(
            dict.fromkeys(name for model in reversed(models) for name in model.features)
        )
        self._trees = trees
        self._node_budget = node_budget
        self._is_small = sum(model.nodes for model in models) <= node_budget

    @property
    def newest_id(self) -> str:
        """The latest model's id as a SQL expression."""
        return f"bigint({self.models[-1].model_id if self.models else 'NULL'})"

    def id_in_force(self, as_of: str) -> str:
        """Return SQL for the id of the latest model uploaded at or before ``as_of``, or null if there is none."""
        cases = [
            f"WHEN {as_of} >= {timestamp(model.uploaded_at)} THEN {model.model_id}L"
            for model in self.models
        ]
        return f"CASE {' '.join(reversed(cases))} END" if cases else "bigint(NULL)"

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``model_id`` and the mean prediction across trees."""
        return self.predict_by_model(self._with_newest(df))

    def predict_with_each(self, df: DataFrame) -> DataFrame:
        """Return one prediction per input row and model."""
        model_ids = ", ".join(f"{model.model_id}L" for model in self.models)
        return self.predict_by_model(
            with_sql_columns(
                df, model_id=f"explode(cast(array({model_ids}) AS array<bigint>))"
            )
        )

    def predict_by_model(
        self,
        df: DataFrame,
        output_col: str = PREDICTION,
        max_depth: int | None = None,
        model_id: str = "model_id",
    ) -> DataFrame:
        """Add the prediction of the model selected by the ``model_id`` expression, or null where the id is null."""
        scored_df = self._walk(
            df, partial(walk.value_summary, max_depth=max_depth), model_id
        )
        # Clamp the mean, since rounding can push the mean of equal values just outside their range.
        return with_sql_columns(
            scored_df,
            **{output_col: "least(greatest(_walk[0] / _walk[1], _walk[2]), _walk[3])"},
        ).drop("_walk")

    def with_tree_values(self, df: DataFrame) -> DataFrame:
        """Add ``tree_values``, an array of per-tree predictions."""
        scored_df = self._walk(
            self._with_newest(df), walk.tree_values, width=self._tree_count
        )
        return scored_df.withColumnRenamed("_walk", "tree_values")

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add ``base_value`` and per-feature ``contributions``, which together sum to the prediction."""
        scored_df = self._walk(self._with_newest(df), walk.path_credits)
        num_trees = self._tree_count
        num_features = len(self.features)
        return with_sql_columns(
            scored_df,
            base_value=f"_walk[{num_features}] / {num_trees}",
            contributions=f"transform(slice(_walk, 1, {num_features}), credit -> credit / {num_trees})",
        ).drop("_walk")

    @property
    def _tree_count(self) -> int:
        return len(self.models[-1].tree_sizes) if self.models else 1

    def _with_newest(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(df, model_id=self.newest_id).filter(
            "model_id IS NOT NULL"
        )

    def _walk(
        self,
        df: DataFrame,
        kernel: walk.Kernel,
        model_id: str = "model_id",
        width: int = 1,
    ) -> DataFrame:
        """Add the kernel's output as ``_walk``. Each row has about ``width`` values, or fewer than the feature count."""
        require_features(df, self.features)
        get_forests = self._forests
        block_rows = (
            1 if self._is_small else _BLOCK_VALUES // (len(self.features) + width)
        )

        @F.arrow_udf("array<double>")
        def walk_trees(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for model_ids, *columns in _blocks(batches, block_rows):
                yield walk.evaluate_forests(get_forests(), kernel, model_ids, columns)

        input_exprs = (
            (model_id, *map(quoted, self.features))
            if self.features
            else (model_id, "0D")
        )
        return df.withColumn("_walk", walk_trees(*map(F.expr, input_exprs)))

    @cached_property
    def _forests(self) -> Callable[[], walk.Forests]:
        """A callable that tasks use to get each model's trees."""
        forests = {}
        if self._is_small:
            selected_trees_df = self._trees.filter(
                F.col("model_id").isin([model.model_id for model in self.models])
            )
            trees_table = selected_trees_df.toArrow().sort_by("tree_id")
            for model_id, nodes in zip(
                trees_table["model_id"].to_pylist(), trees_table["nodes"]
            ):
                forests.setdefault(model_id, []).append(
                    walk.nodes_to_tree(nodes.values, self.features)
                )
            forests_broadcast = self._trees.sparkSession.sparkContext.broadcast(forests)
            return lambda: forests_broadcast.value
        # Streaming queries reuse the scorer, so its tree files must outlive the micro-batch.
        with lasting_scratch():
            for model in self.models:
                model_trees_df = self._trees.filter(f"model_id = {model.model_id}L")
                forests[model.model_id] = write_tree_files(
                    model_trees_df, self.features, ceil(model.nodes / self._node_budget)
                )
        return lambda: forests


def _blocks(
    batches: Iterator[tuple[pa.Array, ...]], min_rows: int
) -> Iterator[list[pa.Array]]:
    """Concatenate consecutive batches into blocks of at least ``min_rows`` rows. The last block may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(columns[0]) for columns in buffer) >= min_rows:
            yield [pa.concat_arrays(chunks) for chunks in zip(*buffer)]
            buffer = []
    if buffer:
        yield [pa.concat_arrays(chunks) for chunks in zip(*buffer)]
