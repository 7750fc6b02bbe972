"""A mergeable quantile sketch with bounded relative error, stored as rows (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a ``count`` for each logarithmic ``bucket`` of values. Merging sums the counts, so it is exact and
independent of partitioning. A sketch has a few hundred rows regardless of input size.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
ZERO_THRESHOLD = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch of ``value`` per combination of ``keys``. Values up to ``ZERO_THRESHOLD`` count as 0."""
    bucket = F.ceil(
        F.log(F.greatest(value, F.lit(ZERO_THRESHOLD)) / ZERO_THRESHOLD)
        / log(_BUCKET_GROWTH_FACTOR)
    )
    return df.groupBy(*keys, bucket.cast("int").alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer groups or combine multiple runs."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch, with its total count as ``size`` and a column for each named quantile."""
    window = Window.partitionBy(*keys)
    cumulative_df = sketches.withColumns(
        {
            "size": F.sum("count").over(window),
            "so_far": F.sum("count").over(window.orderBy("bucket")),
        }
    )
    bucket_value = F.when(
        F.col("bucket") > 0,
        ZERO_THRESHOLD * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * (1 - RELATIVE_ERROR),
    ).otherwise(0.0)
    rank_reached = {
        name: F.col("so_far") >= quantile * F.col("size")
        for name, quantile in quantiles.items()
    }
    return cumulative_df.groupBy(*keys, "size").agg(
        *(
            F.min(F.when(rank_reached[name], bucket_value)).alias(name)
            for name in quantiles
        )
    )
