"""Evaluation metrics for examples with a ``target`` and a prediction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.sql import with_sql_columns, aggregate_by
from quotemill.operators.signals import NOISE_TOLERANCE
from quotemill.schema import PREDICTION
from quotemill.series import BY_TICKER, SeriesSpec

ERROR = f"(target - {PREDICTION})"
MAE = f"avg(abs({ERROR}))"
MSE = f"avg({ERROR} * {ERROR})"
RMSE = f"sqrt({MSE})"
NAIVE_MAE = "avg(abs(target - close_price))"


def metrics(predictions: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """Compute regression metrics per group, including the MAE of a no-change baseline (``naive_mae``).

    If a group's target is constant, ``r2`` is 1 for a perfect fit and 0 otherwise.
    """
    return aggregate_by(
        predictions,
        by,
        examples="count(*)",
        mean_target="avg(target)",
        mean_error=f"avg({ERROR})",
        r2=f"""if(min(target) = max(target),
                  double(max(abs({ERROR})) = 0),
                  1 - try_divide({MSE}, var_pop(target)))""",
        mae=MAE,
        rmse=RMSE,
        naive_mae=NAIVE_MAE,
    )


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add ``actual``, ``predicted``, their difference ``residual`` and its absolute value ``abs_error``."""
    return with_sql_columns(
        predictions,
        actual="target",
        predicted=PREDICTION,
        residual=ERROR,
        abs_error=f"abs({ERROR})",
    )


def scorecard(predictions: DataFrame, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Compute each group's MAE relative to a no-change baseline, and its directional hit rate."""
    stats = aggregate_by(
        predictions,
        by,
        examples="count(*)",
        mae=MAE,
        naive_mae=NAIVE_MAE,
        moves="count_if(target != close_price)",
        hits=f"count_if(sign(target - close_price) * sign({PREDICTION} - close_price) > 0)",
    )
    return stats.selectExpr(
        *by,
        "examples",
        "mae",
        "naive_mae",
        "try_divide(mae, naive_mae) AS mae_ratio",
        "moves",
        "hits",
        "try_divide(hits, moves) AS hit_rate",
    )


def backtest(predictions: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Backtest a close-to-close strategy on each series, with initial equity of 1 and no transaction costs.

    Only bars with a positive close and target are used. A bar is ``held`` if its prediction exceeds its
    close. ``equity`` compounds the returns of held bars, and ``hold_equity`` is the buy-and-hold benchmark.
    ``drawdown`` is the fractional decline in equity from its running peak.
    """
    bars = predictions.filter("close_price > 0 AND target > 0").selectExpr(
        *series.identity,
        f"{PREDICTION} - close_price > {NOISE_TOLERANCE} AS held",
        "ln(target) - ln(close_price) AS _growth",
    )
    bars = series.running_total(
        bars, "_traded", "_total", "if(held, _growth, 0D)"
    ).drop("_total")
    bars = series.running_max(
        series.running_total(bars, "_kept", "_total", "_growth"), "_top", "_traded"
    )
    return bars.selectExpr(
        *series.identity,
        "held",
        "exp(_traded) AS equity",
        "exp(_kept) AS hold_equity",
        "1 - exp(_traded - greatest(_top, 0D)) AS drawdown",
    )


def relative_error_quantiles(
    predictions: DataFrame, by: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of the absolute relative error, over positive targets."""
    quantiles = aggregate_by(
        predictions.filter("target > 0"),
        by,
        examples="count(*)",
        found=f"percentile_approx(abs({ERROR}) / target, array(0.5D, 0.9D, 0.99D), {accuracy:d})",
    )
    return quantiles.selectExpr(
        *by, "examples", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
    )
