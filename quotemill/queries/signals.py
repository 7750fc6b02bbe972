"""Trading signals and market-wide summaries derived from the daily indicators."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import signals
from quotemill.operators.examples import labelled_rows
from quotemill.queries.tables import Tables


def indicator_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with a moving average, MACD or stochastic crossover."""
    tables = Tables(spark, data_dir)
    return signals.crossovers(tables.indicators(), tables.by_ticker)


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when the close first breaks out of its Bollinger Bands or Keltner Channel."""
    tables = Tables(spark, data_dir)
    return signals.breakouts(tables.indicators(), tables.by_ticker)


def squeeze_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-volatility periods when the Bollinger Bands are inside the Keltner Channel."""
    tables = Tables(spark, data_dir)
    return signals.squeezes(tables.indicators(), tables.by_ticker)


def latest_indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest indicators, with its market rank by RSI and by relative ATR."""
    return signals.build_market_screen(Tables(spark, data_dir).read("daily_bars"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth from advancing, trending, overbought and oversold tickers."""
    tables = Tables(spark, data_dir)
    return signals.market_breadth(tables.indicators(), tables.by_ticker)


def oscillator_zone_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise next-bar returns for each RSI and stochastic oscillator zone."""
    tables = Tables(spark, data_dir)
    return signals.compute_zone_outcomes(
        labelled_rows(tables.daily_bars(), tables.by_ticker)
    )
