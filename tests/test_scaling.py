"""Tests that optimizations limiting task memory and disk usage apply without changing results."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

from quotemill import workspace
from quotemill.functions.sql import create_small_dataframe
from quotemill.operators import examples, sweep
from quotemill.queries.catalog import QUERIES
from quotemill.queries.indicators import SWEEP_PERIODS
from quotemill.queries.tables import Tables
from quotemill.sources.bar_csv import BarFiles
from quotemill.sources.objects import _fetch_task, write_texts
from quotemill.workspace import create_scratch_folder
from tests.helpers import (
    assert_same_rows,
    make_bars,
    get_physical_plan,
    run_reference_sql,
    read_file_texts,
)


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def assert_partitioned_by_size(spark, data_dir, monkeypatch, query_name, table_name):
    """Assert 12 partitions (three waves of four tasks) and correct results with task input capped at 10% of the table."""
    monkeypatch.setattr(
        workspace,
        "TASK_INPUT_BYTES",
        Path(data_dir, f"{table_name}.parquet").stat().st_size / 10,
    )
    result_df = QUERIES[query_name](spark, data_dir)
    plan = get_physical_plan(result_df)
    assert set(re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)) == {"12"}
    assert_same_rows(result_df, run_reference_sql(data_dir, query_name))
    return plan


def test_overwriting_object_leaves_its_duplicates_unchanged(spark, tmp_path):
    dedup_index = create_scratch_folder(spark, "twins")
    for rows in (
        [("a", "old"), ("b", "old")],
        [("a", "new"), ("c", "old"), ("a", "new")],
    ):
        objects_df = create_small_dataframe(
            spark, rows, "name string, text string"
        ).coalesce(1)
        write_texts(
            objects_df, str(tmp_path), "name", "text", ["name"], twin_index=dedup_index
        )
    assert read_file_texts(tmp_path) == {"a": "new", "b": "old", "c": "old"}


def test_sweep_sorts_only_bars_and_preserves_window_frames_across_batches(
    spark, odd_dir, small_batches
):
    sweep_df = sweep.sweep_periods(Tables(spark, odd_dir).daily_bars(), SWEEP_PERIODS)
    assert [
        get_physical_plan(sweep_df).count(node) for node in ("Exchange", "Sort [")
    ] == [1, 1]
    assert_same_rows(sweep_df, run_reference_sql(odd_dir, "indicator_period_sweep"))


def test_crossovers_partition_by_size_and_sort_only_direction_changes(
    spark, odd_dir, monkeypatch
):
    plan = assert_partitioned_by_size(
        spark, odd_dir, monkeypatch, "indicator_crossovers", "daily_bars"
    )
    assert re.search(
        r"Filter .*NOT \(direction#\d+ <=> _last", plan.partition("Sort [")[2]
    )


def test_training_set_matches_window_results_exactly_without_rolling_aggregates(
    spark, odd_dir, small_batches
):
    extreme_df = make_bars(
        spark, HUGE=[(1, 1e308, -1e308, 1e308 * (-1) ** (n // 3), 1) for n in range(60)]
    )
    bars_df = Tables(spark, odd_dir).daily_bars().union(extreme_df)
    actual_df = examples.training_set(bars_df)
    expected_df = examples.with_split(examples.labelled_rows(bars_df)).drop(
        "test_index"
    )
    assert [
        get_physical_plan(actual_df).count(node) for node in ("avg(", "stddev")
    ] == [1, 0]
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_top_expected_moves_partitions_by_size(spark, odd_dir, monkeypatch):
    assert_partitioned_by_size(
        spark, odd_dir, monkeypatch, "top_expected_moves", "daily_bars"
    )


def test_fetch_task_yields_size_bounded_batches(tmp_path):
    text = "head\n" + "line\n" * 100_000
    (tmp_path / "a.csv").write_text(text)
    request_batch = pa.RecordBatch.from_pylist(
        [{"file_name": "a.csv", "name": "a.csv", "parts": 1, "part": 1}] * 20
    )
    batches = list(_fetch_task(tmp_path.as_uri(), [request_batch]))
    assert [
        csv_text for batch in batches for csv_text in batch["csv_text"].to_pylist()
    ] == [text] * 20
    assert max(batch.nbytes for batch in batches) < 2 << 20


@pytest.mark.parametrize("query", ["indicator_job", "prediction_job"])
def test_file_jobs_compute_rolling_statistics_in_batches(
    spark, odd_dir, monkeypatch, small_batches, query
):
    plans = []

    def capture_plan_and_materialize(df, purpose):
        plans.append(get_physical_plan(df))
        return workspace.materialize(df, purpose)

    monkeypatch.setattr(
        "quotemill.sources.objects.materialize", capture_plan_and_materialize
    )
    assert_same_rows(QUERIES[query](spark, odd_dir), run_reference_sql(odd_dir, query))
    assert "add_statistics" in plans[0] and "stddev" not in plans[0]
