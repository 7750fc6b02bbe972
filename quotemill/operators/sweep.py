"""Parameter sweep that computes period-based indicators for multiple periods in one run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.sql import quoted
from quotemill.operators import formulas
from quotemill.operators.formulas import IndicatorFormula
from quotemill.schema import KELTNER, STOCHASTIC
from quotemill.series import BY_TICKER, SeriesSpec

SWEEP_INDICATORS = (
    "rsi",
    "bb_middle",
    "bb_upper",
    "bb_lower",
    "atr",
    *KELTNER,
    *STOCHASTIC,
)

# Extra lookback bars required by the stochastic oscillator's %K and %D smoothing.
_SMOOTHING_BARS = 4


def sweep_periods(
    bars: DataFrame, periods: Sequence[int], series: SeriesSpec = BY_TICKER
) -> DataFrame:
    """Return one row per bar and ``period_bars``, with the ``SWEEP_INDICATORS`` for that period.

    All periods are computed in wide format and then unpivoted, so bars are shuffled and sorted only once.
    """

    def build_formulas(spec: SeriesSpec) -> list[IndicatorFormula]:
        return [
            formula
            for period in periods
            for formula in _build_period_formulas(spec, period)
        ]

    def struct_expr(period: int) -> str:
        fields = ", ".join(f"{name}_{period} AS {name}" for name in SWEEP_INDICATORS)
        return f"struct({period:d} AS period_bars, {fields})"

    periods = sorted(set(periods))
    names = [f"{name}_{period}" for period in periods for name in SWEEP_INDICATORS]
    pruned = bars.drop("open_price", "volume")
    wide = formulas.compute_indicators(
        pruned,
        series,
        build_formulas,
        names,
        max(periods) + _SMOOTHING_BARS,
        batched=True,
    )
    return wide.selectExpr(
        *map(quoted, series.identity),
        f"inline(array({', '.join(map(struct_expr, periods))}))",
    )


def _build_period_formulas(spec: SeriesSpec, period: int) -> list[IndicatorFormula]:
    builders = (
        formulas.rsi,
        formulas.bollinger,
        formulas.atr,
        formulas.keltner,
        formulas.stochastic,
    )
    return [build(spec, period, suffix=f"_{period}") for build in builders]
