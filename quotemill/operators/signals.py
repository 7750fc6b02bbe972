"""Trading signals and market summaries derived from bars with indicator columns."""

from dataclasses import replace

from pyspark.sql import DataFrame

from quotemill.functions.sql import double_literal, with_sql_columns, aggregate_by
from quotemill.operators.examples import latest_stored_rows
from quotemill.operators.ordering import with_descending_rank
from quotemill.series import BY_TICKER, SeriesSpec
from quotemill.workspace import materialize

# Differences this small are floating-point error in the averages, not signals.
NOISE_TOLERANCE = double_literal(1e-9)

LINE_PAIRS = {
    "ma": "ma_20 - ma_50",
    "macd": "macd - macd_signal",
    "stochastic": "stoch_k - stoch_d",
}
BANDS = {"bollinger": ("bb_upper", "bb_lower"), "keltner": ("kc_upper", "kc_lower")}
OSCILLATORS = ("rsi", "stoch_k")


def crossovers(table: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Find the bars where a fast line crosses its slow line, skipping bars where they are equal within tolerance."""
    direction_exprs = {
        pair: f"if(abs({diff}) > {NOISE_TOLERANCE}, if({diff} > 0, 'up', 'down'), NULL)"
        for pair, diff in LINE_PAIRS.items()
    }
    directions = with_sql_columns(
        table, **{f"_{pair}": expr for pair, expr in direction_exprs.items()}
    )
    directions = directions.select(
        *series.identity, "close_price", *(f"_{pair}" for pair in direction_exprs)
    )
    lagged = series.with_previous(
        directions, **{f"_last_{pair}": f"_{pair}" for pair in direction_exprs}
    )
    stack_args = ", ".join(
        f"'{pair}', _{pair}, _last_{pair}" for pair in direction_exprs
    )
    unpivoted = lagged.selectExpr(
        "*",
        f"stack({len(direction_exprs)}, {stack_args}) AS (line_pair, direction, _last)",
    )
    # Only the first bar of a run in one direction can be a crossover, so filter to those before sorting by pair.
    candidates = unpivoted.filter(
        "direction IS NOT NULL AND direction IS DISTINCT FROM _last"
    )
    by_pair = replace(series, keys=(*series.keys, "line_pair"))
    crossings = by_pair.with_previous(candidates, _before="direction").filter(
        "direction != _before"
    )
    return crossings.select(*by_pair.identity, "direction", "close_price")


def breakouts(table: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Find the bars where the close first breaks out of a band, with the side and the boundary it crossed."""
    side_exprs = {
        band: f"""CASE WHEN close_price - {upper} > {NOISE_TOLERANCE} THEN 'above'
                       WHEN {lower} - close_price > {NOISE_TOLERANCE} THEN 'below' END"""
        for band, (upper, lower) in BANDS.items()
    }
    lagged = series.with_previous(
        table, **{f"_{band}": expr for band, expr in side_exprs.items()}
    )
    stack_args = ", ".join(
        f"'{band}', {side_exprs[band]}, _{band}, {upper}, {lower}"
        for band, (upper, lower) in BANDS.items()
    )
    unpivoted = lagged.selectExpr(
        *series.identity,
        "close_price",
        f"stack({len(BANDS)}, {stack_args}) AS (band, side, earlier_side, upper, lower)",
    )
    return unpivoted.filter(
        "side IS NOT NULL AND side IS DISTINCT FROM earlier_side"
    ).selectExpr(
        *series.keys,
        "band",
        *series.order,
        "side",
        "close_price",
        "if(side = 'above', upper, lower) AS edge",
    )


def squeezes(table: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Find runs of consecutive bars whose Bollinger Bands lie entirely inside their Keltner Channel."""
    is_squeeze = f"coalesce(kc_upper - bb_upper > {NOISE_TOLERANCE} AND bb_lower - kc_lower > {NOISE_TOLERANCE}, false)"
    # Gaps and islands: the running count of non-squeeze bars is constant within a run, so it serves as the run ID.
    runs = series.running_total(
        with_sql_columns(table, _inside=is_squeeze),
        "_run",
        "_last_run",
        weight="int(NOT _inside)",
    )
    return aggregate_by(
        runs.filter("_inside"),
        (*series.keys, "_run"),
        start_date="min(bar_date)",
        end_date="max(bar_date)",
        bars="count(*)",
        min_width="min(bb_width)",
        ongoing="max(_run = _last_run)",
    ).drop("_run")


def build_market_screen(
    raw_bars: DataFrame, series: SeriesSpec = BY_TICKER
) -> DataFrame:
    """Compute each series' latest valid indicators from raw bars, ranked by momentum and by volatility."""
    latest = latest_stored_rows(
        raw_bars, series, where="close_price > 0 AND atr IS NOT NULL"
    ).selectExpr(
        *series.identity,
        "close_price",
        "ma_50",
        "rsi",
        "macd_histogram",
        "stoch_k",
        "100 * atr / close_price AS atr_percent",
    )
    latest = materialize(latest, "screen")
    by_momentum = with_descending_rank(latest, "rsi_rank", "round(rsi, 6)")
    by_volatility = with_descending_rank(latest, "atr_rank", "round(atr_percent, 6)")
    return by_momentum.join(
        by_volatility.select(*series.keys, "atr_rank"), list(series.keys)
    )


def market_breadth(
    table: DataFrame,
    series: SeriesSpec = BY_TICKER,
    overbought: float = 70,
    oversold: float = 30,
) -> DataFrame:
    """Count the series advancing, declining, above ``ma_50``, overbought or oversold each day, ignoring null closes."""
    closes = series.with_previous(table, _previous="close_price").filter(
        "close_price IS NOT NULL"
    )
    return aggregate_by(
        with_sql_columns(closes, _level="round(rsi, 6)"),
        ["bar_date"],
        tickers="count(*)",
        advancing="count_if(close_price > _previous)",
        declining="count_if(close_price < _previous)",
        above_ma_50=f"count_if(close_price - ma_50 > {NOISE_TOLERANCE})",
        overbought=f"count_if(_level > {double_literal(overbought)})",
        oversold=f"count_if(_level < {double_literal(oversold)})",
        mean_rsi="avg(rsi)",
    )


def compute_zone_outcomes(examples: DataFrame) -> DataFrame:
    """Summarize next-bar returns over ten equal-width bins of each oscillator's range."""
    levels = examples.filter("close_price > 0").unpivot(
        ["close_price", "target"], list(OSCILLATORS), "oscillator", "level"
    )
    binned = with_sql_columns(
        levels,
        zone_no="int(least(greatest(round(level, 6) / 10, 0), 9))",
        next_return="target / close_price - 1",
    )
    return aggregate_by(
        binned,
        ["oscillator", "zone_no"],
        examples="count(*)",
        rises="count_if(target > close_price)",
        falls="count_if(target < close_price)",
        mean_return="avg(next_return)",
        stddev_return="stddev_samp(next_return)",
    )
