"""Technical indicator queries over the provider's price histories and the archived snapshots."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import indicators, smoothing, sweep
from quotemill.queries.tables import Tables
from quotemill.schema import OHLCV

SWEEP_PERIODS = (5, 10, 14, 20, 50, 200)


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 23 model features (OHLCV plus 18 indicators) for each ticker and day."""
    return Tables(spark, data_dir).indicators()


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each snapshot's bars in date order and add the previous bar's date."""
    tables = Tables(spark, data_dir)
    series = tables.by_snapshot
    lagged = series.with_previous(tables.snapshot_bars(), previous_date="bar_date")
    numbered = series.running_total(lagged, "bar_no", "bars")
    return numbered.select(*series.identity, "bar_no", "previous_date", "close_price")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 14-, 20- and 50-bar simple moving averages of the close for each snapshot."""
    tables = Tables(spark, data_dir)
    return indicators.with_moving_averages(
        tables.snapshot_bars(), tables.by_snapshot
    ).drop(*OHLCV)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain, loss and the 14-bar Relative Strength Index for each snapshot."""
    tables = Tables(spark, data_dir)
    return indicators.with_rsi(tables.snapshot_bars(), tables.by_snapshot).drop(*OHLCV)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12/26/9 MACD for each snapshot using simple moving averages."""
    tables = Tables(spark, data_dir)
    return indicators.with_macd(tables.snapshot_bars(), tables.by_snapshot).drop(*OHLCV)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands for each snapshot."""
    tables = Tables(spark, data_dir)
    return indicators.with_bollinger_bands(
        tables.snapshot_bars(), tables.by_snapshot
    ).drop(*OHLCV)


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and 14-bar Average True Range for each snapshot."""
    tables = Tables(spark, data_dir)
    return indicators.with_atr(tables.snapshot_bars(), tables.by_snapshot).drop(*OHLCV)


def keltner_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Keltner Channels for each snapshot. When computed standalone, as here, they use a 20-bar ATR."""
    tables = Tables(spark, data_dir)
    return indicators.with_keltner_channels(
        tables.snapshot_bars(), tables.by_snapshot
    ).drop(*OHLCV)


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14/3/3 slow stochastic oscillator and its high-low range for each snapshot."""
    tables = Tables(spark, data_dir)
    return indicators.with_stochastic(tables.snapshot_bars(), tables.by_snapshot).drop(
        *OHLCV
    )


def indicator_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period-based indicators for each of ``SWEEP_PERIODS``, to compare settings."""
    tables = Tables(spark, data_dir)
    return sweep.sweep_periods(tables.daily_bars(), SWEEP_PERIODS, tables.by_ticker)


def weekly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and compute all 18 indicators on the result."""
    tables = Tables(spark, data_dir)
    weekly_bars = indicators.resample_to_weekly(tables.daily_bars())
    return indicators.with_indicators(weekly_bars, tables.by_ticker).withColumnRenamed(
        "bar_date", "week_start"
    )


def exponential_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD using true exponential moving averages, which the standard columns only approximate."""
    tables = Tables(spark, data_dir)
    return smoothing.exponential_macd(tables.daily_bars(), tables.by_ticker)


def wilder_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, ATR and Keltner Channels with the recursive smoothing used by charting tools."""
    tables = Tables(spark, data_dir)
    return smoothing.wilder_indicators(tables.daily_bars(), tables.by_ticker)
