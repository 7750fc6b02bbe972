"""Train a separate forest for each series.

MLlib fits one model per Spark job, which doesn't scale to millions of series. Instead, each series is
fitted within the task that holds its rows. For long series, trees are distributed across tasks by index.
A tree depends only on its index, not its task, so the resulting forest is the same.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.forests.grow import grow_trees
from quotemill.forests.settings import FULL_FOREST, ForestSettings
from quotemill.functions.sql import with_sql_columns, aggregate_by
from quotemill.schema import FEATURES, PREDICTION
from quotemill.series import BY_TICKER, SeriesSpec


def predict_per_series(
    examples_df: DataFrame,
    series: SeriesSpec = BY_TICKER,
    settings: ForestSettings = FULL_FOREST,
    min_train_rows: int = 30,
) -> DataFrame:
    """For each series with enough 'train' rows, fit a forest on those rows and predict all of its examples."""
    counted_df = series.running_total(
        series.distribute(examples_df),
        "_train_no",
        "train_rows",
        "int(split = 'train')",
    )
    output_cols = [*series.identity, "split", "train_rows", "target"]
    eligible_df = counted_df.filter(f"train_rows >= {max(min_train_rows, 1)}").select(
        *output_cols, *FEATURES
    )
    schema = f"{eligible_df.select(*output_cols).schema.toNullable().toDDL()}, _sum double, _low double, _high double"
    sort_keys = [(name, "ascending") for name in series.order]

    def fit_predict_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        features = np.vstack([table[name].to_numpy() for name in FEATURES], dtype=float)
        target = table["target"].to_numpy()
        train_indices = np.flatnonzero(table["split"].to_numpy() == "train")
        tree_indices = range(
            table["_share"][0].as_py(), settings.trees, table["_shares"][0].as_py()
        )
        stats = (
            sum(grow_trees(features, target, train_indices, settings, tree_indices)),
            target[train_indices].min(),
            target[train_indices].max(),
        )
        columns = [
            *table.select(output_cols).columns,
            *(np.full(len(target), values) for values in stats),
        ]
        return pa.table(columns, [*output_cols, "_sum", "_low", "_high"])

    if series.segment is None:
        sums_df = (
            with_sql_columns(eligible_df, _shares="1", _share="0")
            .groupBy(*series.keys)
            .applyInArrow(fit_predict_group, schema)
        )
    else:
        shard_counts_df = with_sql_columns(
            eligible_df,
            _shares=f"least(ceil(train_rows / {series.block_rows}), {settings.trees})",
        )
        replicated_df = with_sql_columns(
            shard_counts_df, _share="explode(sequence(0, _shares - 1))"
        )
        partial_sums_df = replicated_df.groupBy(*series.keys, "_share").applyInArrow(
            fit_predict_group, schema
        )
        sums_df = aggregate_by(
            partial_sums_df,
            output_cols,
            _sum="sum(_sum)",
            _low="min(_low)",
            _high="max(_high)",
        )
    return sums_df.selectExpr(
        *output_cols,
        f"least(greatest(_sum / {settings.trees}, _low), _high) AS {PREDICTION}",
    )
