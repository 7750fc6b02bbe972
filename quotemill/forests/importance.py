"""Impurity-based feature importances computed from stored trees."""

from pyspark.sql import DataFrame

from quotemill.functions.sql import with_sql_columns, aggregate_by


def split_importances(versions_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Rank each model's features by their fraction of a tree's error reduction, averaged across trees.

    Trees with no error reduction are excluded.
    """
    squared_error = "{0}.sample_count * {0}.impurity".format
    gain_expr = " - ".join(
        map(squared_error, ("node", "nodes[node.left_node]", "nodes[node.right_node]"))
    )
    splits_expr = f"""transform(filter(nodes, node -> node.feature IS NOT NULL),
                           node -> struct(node.feature AS feature, {gain_expr} AS gain))"""
    trees_df = with_sql_columns(
        with_sql_columns(trees_df, splits=splits_expr),
        total="aggregate(splits.gain, 0D, (sum, gain) -> sum + gain)",
    )
    positive_gain_df = trees_df.filter("total > 0")
    keys = ["model_id", "feature"]
    normalized_gains_df = aggregate_by(
        positive_gain_df.selectExpr("model_id", "total", "inline(splits)"),
        keys,
        shares="sum(gain / total)",
    )
    importances_df = (
        versions_df.selectExpr("model_id", "explode(feature_names) AS feature")
        .join(normalized_gains_df, keys, "left")
        .join(
            aggregate_by(positive_gain_df, ["model_id"], trees="count(*)"),
            "model_id",
            "left",
        )
        .selectExpr(*keys, "coalesce(shares / trees, 0D) AS importance")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature)"
    )
    return with_sql_columns(importances_df, importance_rank=rank_expr)
