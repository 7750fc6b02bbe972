"""Technical indicators over trailing windows of bars.

Windows are row-based, have no minimum size and skip nulls. All moving averages are simple (SMA); see
``smoothing`` for the recursive variants. Input must have one row per bar (``cleaning.clean_bars``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.clock import week_start
from quotemill.functions.sql import with_sql_columns, aggregate_by
from quotemill.operators.formulas import (
    atr,
    averages,
    bollinger,
    compute_indicators,
    keltner,
    macd,
    rsi,
    stochastic,
)
from quotemill.schema import BOLLINGER, INDICATORS, KELTNER, MACD, STOCHASTIC
from quotemill.series import BY_TICKER, SeriesSpec

# The number of preceding bars that can affect any of the 18 standard columns.
LOOKBACK = 49


def with_indicators(
    bars: DataFrame, series: SeriesSpec = BY_TICKER, batched: bool = False
) -> DataFrame:
    """Add all 18 indicators at their standard periods. The Keltner Channel uses the 14-bar ATR.

    ``batched`` gives the same values, and is faster when all indicators are read and no window operation follows.
    """
    builders = (averages, rsi, macd, bollinger, atr, keltner, stochastic)
    return compute_indicators(
        bars,
        series,
        lambda spec: [build(spec) for build in builders],
        INDICATORS,
        LOOKBACK,
        batched,
    )


def with_indicators_where(
    bars: DataFrame, condition: str, series: SeriesSpec = BY_TICKER
) -> DataFrame:
    """Compute ``with_indicators(bars).where(condition)``, pruning bars outside the matching rows' lookback."""

    def compute_block(block: DataFrame, spec: SeriesSpec) -> DataFrame:
        block = with_sql_columns(block, _age=f"row_number() {spec.over(reverse=True)}")
        block = with_sql_columns(
            block,
            _next_wanted=f"max(if({condition}, _age, NULL)) {spec.so_far(reverse=True)}",
        )
        pruned = block.filter(f"_age - _next_wanted <= {LOOKBACK}").drop(
            "_age", "_next_wanted"
        )
        return with_indicators(pruned, spec).filter(condition)

    return series.rolling(bars, compute_block, before=LOOKBACK)


def with_moving_averages(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    periods: Sequence[int] = (7, 14, 20, 50),
) -> DataFrame:
    """Add ``ma_{n}``, the mean close of the last n bars, for each period."""
    names = [f"ma_{period}" for period in periods]
    return compute_indicators(
        bars, series, lambda spec: [averages(spec, periods)], names, max(periods)
    )


def with_rsi(
    bars: DataFrame, series: SeriesSpec = BY_TICKER, period: int = 14
) -> DataFrame:
    """Add each bar's ``gain`` and ``loss`` and the Relative Strength Index, which is 0 for a flat series."""
    return compute_indicators(
        bars, series, lambda spec: [rsi(spec, period)], ("gain", "loss", "rsi"), period
    )


def with_macd(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
) -> DataFrame:
    """Add the MACD line (fast minus slow SMA of the close), its signal line and the histogram."""
    return compute_indicators(
        bars,
        series,
        lambda spec: [macd(spec, fast, slow, signal)],
        MACD,
        max(fast, slow) + signal,
    )


def with_bollinger_bands(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    period: int = 20,
    multiplier: float = 2,
) -> DataFrame:
    """Add the SMA of the close, bands ``multiplier`` sample standard deviations around it and the band width."""
    return compute_indicators(
        bars,
        series,
        lambda spec: [bollinger(spec, period, multiplier)],
        BOLLINGER,
        period,
    )


def with_atr(
    bars: DataFrame, series: SeriesSpec = BY_TICKER, period: int = 14
) -> DataFrame:
    """Add ``true_range`` (null if the low or previous close is missing) and its moving average ``atr``."""
    return compute_indicators(
        bars, series, lambda spec: [atr(spec, period)], ("true_range", "atr"), period
    )


def with_keltner_channels(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    period: int = 20,
    multiplier: float = 2,
) -> DataFrame:
    """Add the SMA of the typical price and bands ``multiplier`` ATRs around it.

    Uses the input's ``atr`` column if present; otherwise adds one computed over ``period`` bars.
    """
    if "atr" in bars.columns:
        return compute_indicators(
            bars,
            series,
            lambda spec: [keltner(spec, period, multiplier)],
            KELTNER,
            period,
        )
    return compute_indicators(
        bars,
        series,
        lambda spec: [atr(spec, period), keltner(spec, period, multiplier)],
        ("atr", *KELTNER),
        period,
    )


def with_stochastic(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    period: int = 14,
    smooth_k: int = 3,
    smooth_d: int = 3,
) -> DataFrame:
    """Add the period's lowest low and highest high, and the stochastic oscillator's smoothed %K and %D lines."""
    return compute_indicators(
        bars,
        series,
        lambda spec: [stochastic(spec, period, smooth_k, smooth_d)],
        ("lowest_low", "highest_high", *STOCHASTIC),
        period + smooth_k + smooth_d,
    )


def resample_to_weekly(bars: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Aggregate daily bars into weekly bars dated by their Monday. The ``bars`` column counts the daily bars."""
    return aggregate_by(
        with_sql_columns(bars, _day="bar_date", bar_date=week_start("bar_date")),
        (*keys, "bar_date"),
        bars="count(*)",
        open_price="min_by(open_price, nvl2(open_price, _day, NULL))",
        high_price="max(high_price)",
        low_price="min(low_price)",
        close_price="max_by(close_price, nvl2(close_price, _day, NULL))",
        volume="try_sum(volume)",
    )
