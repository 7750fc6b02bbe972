"""Tests for approximation error bounds and metric edge cases."""

from datetime import timedelta

import numpy as np
import pytest

from quotemill.functions.sql import create_small_dataframe
from quotemill.operators import evaluation, history, profiling
from quotemill.queries import archive, datasets, forecasts
from quotemill.queries.tables import Tables
from quotemill.schema import PREDICTION
from tests.helpers import assert_same_rows, run_duckdb, run_reference_sql


def assert_near_rank(values, estimate, quantile, allowed):
    values = np.sort(values)
    min_rank = np.searchsorted(values, estimate - 1e-8) + 1
    max_rank = np.searchsorted(values, estimate + 1e-8, side="right")
    tolerance = allowed * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_feature_quantiles(spark, sample_dir):
    table = run_reference_sql(sample_dir, "indicator_table")
    rows = datasets.feature_quantiles(spark, sample_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 23 * 7
    for row in rows:
        values = table[row.feature].drop_null().to_numpy()
        assert row.value_count == len(values)
        assert_near_rank(values, row.quantile_value, row.pct / 100, allowed=1 / 1000)


def test_forecast_error_quantiles(spark, sample_dir):
    scored_pdf = (
        run_reference_sql(sample_dir, "scored_examples").to_pandas().query("target > 0")
    )
    grouped_errors = (scored_pdf.error.abs() / scored_pdf.target).groupby(
        [scored_pdf.split, scored_pdf.bar_date.map(lambda day: day.year)]
    )
    rows = forecasts.forecast_error_quantiles(spark, sample_dir).collect()
    assert {row[:2]: row.examples for row in rows} == grouped_errors.size().to_dict()
    for row in rows:
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert_near_rank(
                grouped_errors.get_group(row[:2]), estimate, quantile, allowed=1 / 500
            )


def test_overlap_estimates(spark, sample_dir):
    archive_pdf = run_duckdb(
        sample_dir,
        "SELECT ticker, bar_date, snapshot_at::DATE AS day FROM snapshot_bars",
    ).to_pandas()
    rows = archive.archive_overlap_estimate(spark, sample_dir).collect()
    assert sum(row.stored_rows for row in rows) == len(archive_pdf)
    for row in rows:
        cumulative_pdf = archive_pdf[
            archive_pdf.day < row.week_start + timedelta(days=7)
        ]
        week_pdf = cumulative_pdf[cumulative_pdf.day >= row.week_start]
        exact_counts = tuple(
            len(pdf.drop_duplicates(["ticker", "bar_date"]))
            for pdf in (week_pdf, cumulative_pdf)
        )
        assert (row.week_start.weekday(), row.stored_rows) == (0, len(week_pdf))
        assert row[2:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_overlap_estimates_ignore_duplicates_and_row_order(spark, sample_dir):
    archive_df = Tables(spark, sample_dir).read("snapshot_bars")
    expected_df = history.estimate_weekly_overlap(archive_df)
    actual_df = history.estimate_weekly_overlap(
        archive_df.union(archive_df).repartition(9)
    )
    assert_same_rows(actual_df.drop("stored_rows"), expected_df.drop("stored_rows"))


def test_metrics(spark):
    cases = {
        "shifted": ([1, 2, 3, 4], [2, 3, 4, 5], (0.2, 1, 1)),
        "worse than the mean": ([1, 2, 3, 4], [1, 2, 3, 8], (-2.2, 1, 2)),
        "constant and exact": ([0.1] * 3, [0.1] * 3, (1, 0, 0)),
        "constant and missed": ([5, 5], [4, 6], (0, 1, 1)),
    }
    rows = [
        (name, *pair, 0)
        for name, (targets, predictions, _) in cases.items()
        for pair in zip(targets, predictions)
    ]
    scored_df = create_small_dataframe(
        spark,
        rows,
        f"split string, target double, {PREDICTION} double, close_price double",
    )
    actual = {
        row.split: (row.r2, row.mae, row.rmse)
        for row in evaluation.metrics(scored_df).collect()
    }
    assert actual == {
        name: pytest.approx(expected) for name, (_, _, expected) in cases.items()
    }


def test_correlations_are_stable_for_large_means_and_null_for_constants(spark):
    df = spark.range(30_001, numPartitions=7).selectExpr(
        "1e12 + id % 5 AS a", "-(id % 5) AS b", "0.1D AS c"
    )
    actual = sorted(
        map(tuple, profiling.compute_correlations(df, ["c", "b", "a"]).collect())
    )
    expected_corr = pytest.approx(-1, abs=1e-7)
    assert actual == [
        ("a", "b", 30_001, expected_corr),
        ("a", "c", 30_001, None),
        ("b", "c", 30_001, None),
    ]
