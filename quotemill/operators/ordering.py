"""Global offsets and ranks without a single-partition sort."""

from collections.abc import Iterable, Sequence
from itertools import accumulate
from math import ceil, isfinite

from pyspark.sql import DataFrame

from quotemill.functions.sql import with_sql_columns, quoted, aggregate_by
from quotemill.series import SeriesSpec

_MIN_RANGES = 64
_MAX_RANGES = 1 << 18
ROWS_PER_RANGE = 2_000_000


def estimate_range_count(rows: DataFrame) -> int:
    """Choose a range count for a materialized table, so each range fits a task and the totals fit the driver."""
    return min(max(ceil(rows.count() / ROWS_PER_RANGE), _MIN_RANGES), _MAX_RANGES)


def with_cumulative_offset(
    rows: DataFrame, order: Sequence[str], name: str, weight: str, bucket: str
) -> tuple[DataFrame, int]:
    """Add the total ``weight`` of all preceding rows in ``order`` (an exclusive prefix sum); also return the grand total.

    ``bucket`` is a SQL expression that splits the sort order into ``estimate_range_count`` ranges, numbered
    from 0. Only one total per range is collected. ``rows`` is scanned twice, so it should be materialized.
    """
    bucketed = with_sql_columns(rows, _range=bucket)
    totals = dict(aggregate_by(bucketed, ["_range"], size=f"sum({weight})").collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )
    range_offset = f"{_array_literal(offsets, 'bigint')}[_range]"
    running_sum = f"sum({weight}) {SeriesSpec(('_range',), tuple(order)).so_far()}"
    return (
        with_sql_columns(
            bucketed, **{name: f"{range_offset} + {running_sum} - {weight}"}
        ).drop("_range"),
        offsets[-1],
    )


def quantile_bucket_expr(rows: DataFrame, column: str) -> str:
    """Build a ``bucket`` expression for ``with_cumulative_offset`` that bins a numeric column by approximate quantile."""
    num_ranges = estimate_range_count(rows)
    quantiles = rows.approxQuantile(
        column,
        [index / num_ranges for index in range(1, num_ranges)],
        0.25 / num_ranges,
    )
    boundaries = _array_literal(sorted({0.0, *filter(isfinite, quantiles)}), "double")
    search_steps = _array_literal(
        (1 << bit for bit in range(num_ranges.bit_length(), -1, -1)), "int"
    )
    return f"aggregate({search_steps}, 0, (n, step) -> if(get({boundaries}, n + step - 1) < {quoted(column)}, n + step, n))"


def with_descending_rank(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater ``value``, which must not be null.

    Rows are first aggregated by value, so a large tie costs no more than any other value.
    """
    keyed = with_sql_columns(rows, _negated=f"-({value})")
    value_counts = aggregate_by(keyed, ["_negated"], _tied="count(*)")
    offsets, _ = with_cumulative_offset(
        value_counts,
        ["_negated"],
        "_ahead",
        "_tied",
        quantile_bucket_expr(keyed, "_negated"),
    )
    ranks = offsets.selectExpr("_negated", f"_ahead + 1 AS {quoted(name)}")
    return keyed.join(ranks, "_negated").drop("_negated")


def _array_literal(values: Iterable[float], sql_type: str) -> str:
    """Build a SQL expression for a non-empty numeric array that is fast to parse at any length."""
    return f"cast(split('{','.join(map(repr, values))}', ',') AS array<{sql_type}>)"
