"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.workspace import materialize, get_task_count

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICES_PER_TASK = 8


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and clean up the shuffle files used to compute it."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(rows, label)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def nest_columns(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct so ``extra_cols`` can be added without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unnest_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace any fields with the same name."""
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in field_names), *extra_cols
    )


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` column, sent to the JVM as a single string."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def with_rank(
    rows: DataFrame, group_col: str, group_sizes: Sequence[int], hash_col: str
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by the 64-bit hash in ``hash_col``.

    Group IDs are zero-based indices into ``group_sizes``. To avoid skew, large groups are split into
    hash-range slices that are ranked independently. The broadcast offsets table has one row per group
    plus a few per task. ``rows`` is read twice.
    """
    rows_per_slice = _rows_per_slice(rows, sum(group_sizes))
    n_slices = long_array_literal(ceil(size / rows_per_slice) for size in group_sizes)[
        F.col(group_col)
    ]
    sliced_df = rows.withColumn("slice", _slice_index(hash_col, n_slices))
    return with_rank_by_slices(
        sliced_df, group_col, "slice", hash_col, few_slices=True
    ).drop("slice")


def with_rank_by_table(
    rows: DataFrame,
    group_col: str,
    groups_df: DataFrame,
    total_rows: int,
    hash_col: str,
) -> DataFrame:
    """Add ``rank`` like ``with_rank``, but read the sizes from a DataFrame to support any number of groups.

    ``groups_df`` must have ``group_col`` and a ``size`` column that sums to ``total_rows``; all of its
    columns are added to the result. Only the few groups that need multiple slices are broadcast. The
    final join key includes the slice, so large groups don't skew that join either.
    """
    n_slices = F.greatest(
        F.ceil(F.col("size") / _rows_per_slice(rows, total_rows)), F.lit(1)
    )
    large_groups_df = F.broadcast(
        groups_df.select(group_col, n_slices.alias("slices")).filter("slices > 1")
    )
    sliced_df = rows.join(large_groups_df, group_col, "left").withColumn(
        "slice", _slice_index(hash_col, F.coalesce("slices", F.lit(1)))
    )
    group_slices_df = groups_df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    return (
        with_rank_by_slices(sliced_df.drop("slices"), group_col, "slice", hash_col)
        .join(group_slices_df, [group_col, "slice"])
        .drop("slice")
    )


def with_rank_by_slices(
    rows: DataFrame,
    group_col: str,
    slice_col: str,
    order_col: str,
    few_slices: bool = False,
) -> DataFrame:
    """Add a zero-based ``rank`` per group, ordered by ``slice_col`` then ``order_col``. Each slice must fit in one task."""
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(slice_col)
    ) - F.col("count")
    offsets_df = (
        rows.groupBy(group_col, slice_col)
        .count()
        .select(group_col, slice_col, offset.alias("offset"))
    )
    rank_in_slice = (
        F.row_number().over(Window.partitionBy(group_col, slice_col).orderBy(order_col))
        - 1
    )
    joined_df = rows.join(
        F.broadcast(offsets_df) if few_slices else offsets_df, [group_col, slice_col]
    )
    return joined_df.withColumn("rank", F.col("offset") + rank_in_slice).drop("offset")


def _rows_per_slice(rows: DataFrame, total_rows: int) -> float:
    return max(total_rows / (_SLICES_PER_TASK * get_task_count(rows.sparkSession)), 1)


def _slice_index(hash_col: str, n_slices: Column) -> Column:
    return F.shiftright((F.shiftright(hash_col, 32) + (1 << 31)) * n_slices, 32)
