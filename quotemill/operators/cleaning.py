"""Initial cleaning of stored bars, which may contain duplicates or non-finite values."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.functions.sql import with_sql_columns, finite_or_null, struct_of
from quotemill.schema import CORPORATE_ACTIONS, PRICES
from quotemill.series import BY_TICKER, SeriesSpec


class PreparedBars(NamedTuple):
    """Cleaned, partitioned bars and the series spec to pass with them to downstream operators."""

    bars: DataFrame
    series: SeriesSpec


def with_finite_values(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices, dividends, splits and capital gains with nulls."""
    columns = set(bars.columns)
    return with_sql_columns(
        bars,
        **{
            name: finite_or_null(name)
            for name in (*PRICES, *CORPORATE_ACTIONS)
            if name in columns
        },
    )


def clean_bars(bars: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Deduplicate bars and replace non-finite values with nulls.

    Duplicates are combined map-side before the shuffle, so a heavily duplicated bar can't skew its series' task.
    """
    return with_finite_values(bars).dropDuplicates(list(series.identity))


def prepare_series(raw_bars: DataFrame, series: SeriesSpec = BY_TICKER) -> PreparedBars:
    """Clean daily bars as in ``clean_bars`` and partition them for window functions.

    If every series fits in one task, duplicates included, deduplication and the windows share one shuffle
    and one sort. Otherwise bars are deduplicated first, and series that are still too long are segmented.
    """
    if not series.fits_a_task(raw_bars):
        series = series.sized_for(raw_bars)
        return PreparedBars(series.distribute(clean_bars(raw_bars, series)), series)
    sort_key = struct_of(series.order)
    lagged = series.with_previous(
        series.distribute(with_finite_values(raw_bars)), _before=sort_key
    )
    return PreparedBars(
        lagged.filter(f"_before IS DISTINCT FROM {sort_key}").drop("_before"), series
    )
