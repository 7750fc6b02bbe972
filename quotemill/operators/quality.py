"""Data quality checks on bars: missing values, invalid values and gaps in a series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.sql import all_not_null, with_sql_columns, quoted, aggregate_by
from quotemill.operators.cleaning import clean_bars, with_finite_values
from quotemill.schema import OHLCV, PRICES
from quotemill.series import BY_TICKER, SeriesSpec

QUALITY_CHECKS = {
    "missing_value": f"NOT {all_not_null(OHLCV)}",
    "non_positive_price": f"least({', '.join(PRICES)}) <= 0",
    "negative_volume": "volume < 0",
    "high_below_low": "high_price < low_price",
    "outside_range": """low_price <= high_price
        AND (least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price)""",
}


def with_faults(bars: DataFrame) -> DataFrame:
    """Add ``faults``, the names of the checks that each bar fails. A check that evaluates to null passes."""
    check_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in QUALITY_CHECKS.items()
    )
    return with_sql_columns(bars, faults=f"array_compact(array({check_exprs}))")


def drop_incomplete(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    optional_columns: Sequence[str] = ("capital_gains",),
) -> DataFrame:
    """Drop rows with missing values and deduplicate to one row per bar.

    A column in ``optional_columns`` is ignored for a series only if it is missing from all of that series' bars.
    """
    finite_bars = with_finite_values(bars)
    complete_bars = finite_bars.filter(
        all_not_null(name for name in bars.columns if name not in optional_columns)
    )
    for name in optional_columns:
        presence = aggregate_by(
            finite_bars, series.keys, _has_column=f"count({quoted(name)}) > 0"
        )
        complete_bars = complete_bars.join(presence, list(series.keys)).filter(
            f"{quoted(name)} IS NOT NULL OR NOT _has_column"
        )
        complete_bars = complete_bars.select(*map(quoted, bars.columns))
    return clean_bars(complete_bars, series)


def gaps(
    bars: DataFrame, series: SeriesSpec = BY_TICKER, min_weekdays: int = 3
) -> DataFrame:
    """Find gaps of at least ``min_weekdays`` weekdays between consecutive bars with a non-null close."""
    null_counts = series.running_total(
        bars, "_blanks", "_all_blanks", weight="int(close_price IS NULL)"
    )
    valid_bars = null_counts.filter("close_price IS NOT NULL")
    pairs = series.with_next(valid_bars, next_date="bar_date", _next_blanks="_blanks")
    weekdays_between = f"{_weekdays_before_expr('next_date')} - {_weekdays_before_expr('date_add(bar_date, 1)')}"
    return pairs.selectExpr(
        *series.keys,
        "bar_date AS last_date",
        "next_date",
        f"int({weekdays_between}) AS missing_weekdays",
        "_next_blanks - _blanks AS blank_bars",
    ).filter(f"missing_weekdays >= {min_weekdays:d}")


def _weekdays_before_expr(date_expr: str) -> str:
    """Build a SQL expression that counts weekdays from a fixed Monday up to, but not including, ``date_expr``."""
    return f"(5 * floor(datediff({date_expr}, DATE '2001-01-01') / 7) + least(weekday({date_expr}), 5))"
