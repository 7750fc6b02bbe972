"""Formulas for each indicator family, and the logic to compute several of them together.

Formulas share their window passes, so all 18 standard columns take one sort and three passes, and
Catalyst prunes the window expressions of unused columns. A ``suffix`` is appended to a formula's column
names, so that it can be computed for several periods without name collisions.

A job that needs every column can compute the windows in Arrow batches instead, which is faster and gives
the same values. In that mode nothing is pruned, and any later window requires another shuffle.
"""

from collections import ChainMap
from collections.abc import Callable, Sequence
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotemill.functions.sql import double_literal, with_sql_columns, quoted
from quotemill.operators.frames import RollingFrames, with_rolling_statistics
from quotemill.series import SeriesSpec

# Replaces a zero denominator in the RSI and the stochastic oscillator.
ZERO_DENOMINATOR = 0.0001

# These reference ``_previous``, the previous bar's close. A null price change counts as zero gain and zero loss.
GAIN = "greatest(close_price - _previous, 0D)"
LOSS = "greatest(_previous - close_price, 0D)"
TRUE_RANGE = """nvl2(
    low_price - _previous,
    greatest(high_price - low_price, abs(high_price - _previous), abs(low_price - _previous)),
    NULL)"""
TYPICAL_PRICE = "(high_price + low_price + close_price) / 3"
_FRAME_INPUTS = (
    "close_price",
    "low_price",
    "high_price",
    GAIN,
    LOSS,
    TRUE_RANGE,
    TYPICAL_PRICE,
)


class IndicatorFormula(NamedTuple):
    """Column names and SQL expressions for one indicator family. Names starting with ``_`` are internal.

    Each pass holds window expressions that may reference columns from earlier passes. ``results`` holds
    row-level arithmetic on those columns, evaluated only for the requested outputs. ``batch`` computes
    the columns of all passes, except ``_previous``, for a batch of bars.
    """

    passes: list[dict[str, str]]
    results: dict[str, str]
    batch: Callable[[RollingFrames], dict[str, pa.Array]]


def compute_indicators(
    bars: DataFrame,
    series: SeriesSpec,
    build_formulas: Callable[[SeriesSpec], list[IndicatorFormula]],
    output_cols: Sequence[str],
    lookback: int,
    batched: bool = False,
) -> DataFrame:
    """Add ``output_cols`` using the given formulas, none of which may look back more than ``lookback`` bars."""

    def compute_block(block: DataFrame, s: SeriesSpec) -> DataFrame:
        passthrough_cols = [name for name in block.columns if name not in output_cols]
        passes, results, batch_funcs = zip(*build_formulas(s))
        merged_passes = [
            ChainMap(*exprs) for exprs in zip_longest(*passes, fillvalue={})
        ]

        def compute_stats(frames: RollingFrames) -> ChainMap:
            return ChainMap(*(batch_func(frames) for batch_func in batch_funcs))

        if batched:
            stat_cols = [
                name for name in ChainMap(*merged_passes) if name != "_previous"
            ]
            lagged = with_sql_columns(block.drop(*stat_cols), **previous_close_exprs(s))
            block = with_rolling_statistics(
                lagged, s, _FRAME_INPUTS, compute_stats, stat_cols, lookback
            )
        else:
            for window_exprs in merged_passes:
                block = with_sql_columns(block, **window_exprs)
        output_exprs = (
            f"{ChainMap(*results).get(name, name)} AS {name}" for name in output_cols
        )
        return block.selectExpr(*map(quoted, passthrough_cols), *output_exprs)

    return series.rolling(bars, compute_block, before=lookback)


def averages(
    s: SeriesSpec, periods: Sequence[int] = (7, 14, 20, 50)
) -> IndicatorFormula:
    """Build the formula for simple moving averages of the close."""
    return IndicatorFormula(
        [_mean_close_exprs(s, *periods)],
        {f"ma_{period}": f"_mean_{period}" for period in periods},
        lambda f: {
            f"_mean_{period}": f.mean(f["close_price"], period) for period in periods
        },
    )


def rsi(s: SeriesSpec, period: int = 14, suffix: str = "") -> IndicatorFormula:
    """Build the formula for the Relative Strength Index."""
    avg_gain = f"_up{suffix}"
    avg_loss = f"_down{suffix}"
    window = s.trailing(period)
    return IndicatorFormula(
        [
            previous_close_exprs(s),
            {avg_gain: f"avg({GAIN}) {window}", avg_loss: f"avg({LOSS}) {window}"},
        ],
        {
            f"rsi{suffix}": f"100 - 100 / (1 + {avg_gain} / {_safe_denominator(avg_loss)})",
            "gain": GAIN,
            "loss": LOSS,
        },
        lambda f: {
            avg_gain: f.mean(f[GAIN], period),
            avg_loss: f.mean(f[LOSS], period),
        },
    )


def macd(
    s: SeriesSpec, fast: int = 12, slow: int = 26, signal: int = 9
) -> IndicatorFormula:
    """Build the formula for the MACD line, signal line and histogram."""
    macd_line = f"_mean_{fast} - _mean_{slow}"

    def compute_batch(f: RollingFrames) -> dict[str, pa.Array]:
        fast_ma, slow_ma = (f.mean(f["close_price"], period) for period in (fast, slow))
        return {
            f"_mean_{fast}": fast_ma,
            f"_mean_{slow}": slow_ma,
            "macd_signal": f.mean(pc.subtract(fast_ma, slow_ma), signal),
        }

    return IndicatorFormula(
        [
            _mean_close_exprs(s, fast, slow),
            {"macd_signal": f"avg({macd_line}) {s.trailing(signal)}"},
        ],
        {"macd": macd_line, "macd_histogram": f"{macd_line} - macd_signal"},
        compute_batch,
    )


def bollinger(
    s: SeriesSpec, period: int = 20, multiplier: float = 2, suffix: str = ""
) -> IndicatorFormula:
    """Build the formula for Bollinger Bands and their width."""
    middle = f"_mean_{period}"
    stddev = f"_deviation{suffix}"
    upper, lower = (
        f"({middle} {sign} {double_literal(multiplier)} * {stddev})" for sign in "+-"
    )
    return IndicatorFormula(
        [
            _mean_close_exprs(s, period)
            | {stddev: f"stddev_samp(close_price) {s.trailing(period)}"}
        ],
        {
            f"bb_middle{suffix}": middle,
            f"bb_upper{suffix}": upper,
            f"bb_lower{suffix}": lower,
            f"bb_width{suffix}": f"{upper} - {lower}",
        },
        lambda f: {
            middle: f.mean(f["close_price"], period),
            stddev: f.deviation(f["close_price"], period),
        },
    )


def atr(s: SeriesSpec, period: int = 14, suffix: str = "") -> IndicatorFormula:
    """Build the formula for the Average True Range."""
    return IndicatorFormula(
        [
            previous_close_exprs(s),
            {f"atr{suffix}": f"avg({TRUE_RANGE}) {s.trailing(period)}"},
        ],
        {"true_range": TRUE_RANGE},
        lambda f: {f"atr{suffix}": f.mean(f[TRUE_RANGE], period)},
    )


def keltner(
    s: SeriesSpec, period: int = 20, multiplier: float = 2, suffix: str = ""
) -> IndicatorFormula:
    """Build the formula for the Keltner Channel. Requires an ATR column from the input or another formula."""
    middle = f"kc_middle{suffix}"
    band_offset = f"{double_literal(multiplier)} * atr{suffix}"
    return IndicatorFormula(
        [{middle: f"avg({TYPICAL_PRICE}) {s.trailing(period)}"}],
        {
            f"kc_upper{suffix}": f"{middle} + {band_offset}",
            f"kc_lower{suffix}": f"{middle} - {band_offset}",
        },
        lambda f: {middle: f.mean(f[TYPICAL_PRICE], period)},
    )


def stochastic(
    s: SeriesSpec,
    period: int = 14,
    smooth_k: int = 3,
    smooth_d: int = 3,
    suffix: str = "",
) -> IndicatorFormula:
    """Build the formula for the slow stochastic oscillator."""
    low = f"_low{suffix}"
    high = f"_high{suffix}"
    window = s.trailing(period)
    fast_k = f"100 * ((close_price - {low}) / {_safe_denominator(f'{high} - {low}')})"

    def compute_batch(f: RollingFrames) -> dict[str, pa.Array]:
        lowest = f.least(f["low_price"], period)
        highest = f.greatest(f["high_price"], period)
        span = pc.subtract(highest, lowest)
        ratio = pc.divide(
            pc.subtract(f["close_price"], lowest),
            pc.if_else(pc.equal(span, 0.0), ZERO_DENOMINATOR, span),
        )
        slow_k = f.mean(pc.multiply(ratio, 100.0), smooth_k)
        return {
            low: lowest,
            high: highest,
            f"stoch_k{suffix}": slow_k,
            f"stoch_d{suffix}": f.mean(slow_k, smooth_d),
        }

    return IndicatorFormula(
        [
            {low: f"min(low_price) {window}", high: f"max(high_price) {window}"},
            {f"stoch_k{suffix}": f"avg({fast_k}) {s.trailing(smooth_k)}"},
            {f"stoch_d{suffix}": f"avg(stoch_k{suffix}) {s.trailing(smooth_d)}"},
        ],
        {f"lowest_low{suffix}": low, f"highest_high{suffix}": high},
        compute_batch,
    )


def _safe_denominator(denominator: str) -> str:
    return f"if({denominator} = 0, {double_literal(ZERO_DENOMINATOR)}, {denominator})"


def previous_close_exprs(s: SeriesSpec) -> dict[str, str]:
    """Return the window pass that computes ``_previous``, the previous bar's close."""
    return {"_previous": f"lag(close_price) {s.over()}"}


def _mean_close_exprs(s: SeriesSpec, *periods: int) -> dict[str, str]:
    return {
        f"_mean_{period}": f"avg(close_price) {s.trailing(period)}"
        for period in periods
    }
