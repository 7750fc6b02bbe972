"""Forecasting, evaluation and explainability queries for the uploaded forest models."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.forests import forecasts
from quotemill.functions.sql import with_sql_columns
from quotemill.operators import evaluation
from quotemill.operators.examples import IS_EXAMPLE, latest_stored_rows
from quotemill.queries.tables import Tables
from quotemill.schema import PREDICTION
from quotemill.series import BY_SNAPSHOT


def score_external_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next close for each complete bar using the latest uploaded model."""
    tables = Tables(spark, data_dir)
    scored = tables.models.newest().predict(tables.complete_rows())
    return scored.select("ticker", "bar_date", "model_id", "close_price", PREDICTION)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, close and prediction for the last five bars of each snapshot."""
    tables = Tables(spark, data_dir)
    latest = latest_stored_rows(tables.read("snapshot_bars"), BY_SNAPSHOT, count=5)
    scored = tables.models.newest().predict(latest)
    return scored.select(
        "ticker", "snapshot_at", "recency", "bar_date", "close_price", PREDICTION
    )


def as_of_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's point-in-time forecast from its own bars and the model active at that time."""
    tables = Tables(spark, data_dir)
    return forecasts.as_of_forecasts(tables.read("snapshot_bars"), tables.models.all())


def realised_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each past forecast with the actual close as first reported in a later snapshot."""
    return forecasts.realised_errors(
        as_of_forecasts(spark, data_dir), Tables(spark, data_dir).read("snapshot_bars")
    )


def multi_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five bars ahead for each ticker, feeding each predicted close back into the indicators."""
    tables = Tables(spark, data_dir)
    return forecasts.multi_step_forecasts(
        tables.read("daily_bars"), tables.models.newest()
    )


def top_expected_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten tickers by predicted return for each day."""
    return forecasts.top_moves(score_external_model(spark, data_dir))


def forecast_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of per-tree predictions for each forecast."""
    tables = Tables(spark, data_dir)
    spread = forecasts.with_prediction_spread(
        tables.complete_rows(), tables.models.newest()
    )
    stat_columns = ("tree_min", "tree_median", "tree_max", "tree_stddev")
    return spread.select("ticker", "bar_date", "trees", PREDICTION, *stat_columns)


def forecast_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each ticker's latest forecast into a base value and per-feature contributions."""
    tables = Tables(spark, data_dir)
    latest = latest_stored_rows(tables.read("daily_bars"))
    contributions = forecasts.attributions(
        latest, tables.models.newest(), keep=["ticker", "bar_date"]
    )
    return contributions.select(
        "ticker", "feature", "bar_date", "base_value", "contribution"
    )


def stored_model_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each uploaded model's features by impurity-based importance."""
    return Tables(spark, data_dir).models.importances()


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the latest model's test error when each feature is permuted."""
    tables = Tables(spark, data_dir)
    return forecasts.permutation_importance(
        tables.held_out_set(), tables.models.newest()
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's R-squared, MAE and RMSE per split, plus the MAE of the naive no-change baseline."""
    tables = Tables(spark, data_dir)
    scored = tables.models.newest().predict(tables.training_set())
    return evaluation.metrics(scored).select(
        "split", "examples", "r2", "mae", "rmse", "naive_mae"
    )


def residual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual next close, prediction and residual over each ticker's test period."""
    tables = Tables(spark, data_dir)
    residuals = evaluation.with_residuals(
        tables.models.newest().predict(tables.held_out_set())
    )
    return residuals.select(
        "ticker", "bar_date", "test_index", "actual", "predicted", "residual"
    )


def last_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual close, prediction and absolute error for each ticker's last test example."""
    tables = Tables(spark, data_dir)
    last_examples = latest_stored_rows(tables.read("daily_bars"), where=IS_EXAMPLE)
    residuals = evaluation.with_residuals(tables.models.newest().predict(last_examples))
    return residuals.select("ticker", "bar_date", "actual", "predicted", "abs_error")


def ticker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest model with the naive no-change baseline and report directional accuracy per ticker."""
    tables = Tables(spark, data_dir)
    return evaluation.scorecard(tables.models.newest().predict(tables.held_out_set()))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ticker over its test period, going long only when the latest model predicts a rise."""
    tables = Tables(spark, data_dir)
    return evaluation.backtest(
        tables.models.newest().predict(tables.held_out_set()), tables.by_ticker
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly metrics for all uploaded models on the same test set."""
    tables = Tables(spark, data_dir)
    test_set = with_sql_columns(
        tables.held_out_set(), month_start="trunc(bar_date, 'month')"
    )
    scored = tables.models.all().predict_with_each(test_set)
    return evaluation.metrics(scored, by=["model_id", "month_start"]).drop(
        "mean_target", "r2"
    )


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's relative error quantiles by split and year."""
    tables = Tables(spark, data_dir)
    scored = tables.models.newest().predict(
        with_sql_columns(tables.training_set(), bar_year="year(bar_date)")
    )
    return evaluation.relative_error_quantiles(scored, by=["split", "bar_year"])
