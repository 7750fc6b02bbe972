"""Tests that a series split across many tasks gives the same results as one processed in a single task."""

from dataclasses import replace

import pytest

from quotemill import series as series_module
from quotemill.functions.sql import with_sql_columns
from quotemill.operators import (
    examples,
    history,
    indicators,
    quality,
    signals,
    smoothing,
    sweep,
)
from quotemill.operators.cleaning import clean_bars, prepare_series
from quotemill.queries.catalog import QUERIES
from quotemill.queries.tables import Tables
from quotemill.series import BY_TICKER
from quotemill.sources import bar_csv
from quotemill.workspace import materialize
from tests.helpers import assert_same_rows, get_physical_plan, run_reference_sql

SMALL_BLOCK_SERIES = replace(BY_TICKER, block_rows=16)


@pytest.fixture(scope="module")
def bars(spark, odd_dir):
    return materialize(clean_bars(Tables(spark, odd_dir).read("daily_bars")), "bars")


@pytest.fixture(scope="module")
def table(bars):
    return materialize(indicators.with_indicators(bars), "table")


@pytest.fixture(scope="module")
def segmented(bars):
    return SMALL_BLOCK_SERIES.sized_for(bars)


def test_only_long_series_are_segmented(bars, segmented):
    assert segmented.segment is not None
    assert BY_TICKER.sized_for(bars).segment is None
    assert replace(BY_TICKER, block_rows=1000).sized_for(bars).segment is None


@pytest.mark.parametrize(
    ("most_listed", "expected"), [(2, {"LONG", None}), (1, {"LONG", None, "SHORT"})]
)
def test_short_series_are_not_segmented_when_few_series_are_long(
    spark, monkeypatch, most_listed, expected
):
    monkeypatch.setattr(series_module, "MAX_LISTED_SERIES", most_listed)
    ticker_expr = "CASE WHEN id < 10 THEN 'SHORT' WHEN id < 60 THEN 'LONG' END"
    bars = with_sql_columns(
        spark.range(100), ticker=ticker_expr, bar_date="date_from_unix_date(int(id))"
    )

    def with_rolling_sum(block, series):
        return with_sql_columns(
            block,
            total=f"sum(id) {series.trailing(4)}",
            in_blocks=str(series.keys != BY_TICKER.keys),
        )

    actual = SMALL_BLOCK_SERIES.sized_for(bars).rolling(
        bars, with_rolling_sum, before=3
    )
    assert {row.ticker for row in actual.collect() if row.in_blocks} == expected
    assert_same_rows(
        actual.drop("in_blocks"), with_rolling_sum(bars, BY_TICKER).drop("in_blocks")
    )


def test_long_series_adds_no_shuffle_for_short_series(bars, segmented):
    assert (
        get_physical_plan(indicators.with_indicators(bars, segmented)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(("block_rows", "shuffles"), [(50_000, 1), (1000, 2)])
def test_deduplication_adds_shuffle_only_when_duplicates_cause_skew(
    spark, odd_dir, bars, block_rows, shuffles
):
    raw_bars = Tables(spark, odd_dir).read("daily_bars")
    prepared = prepare_series(
        raw_bars.union(raw_bars), replace(BY_TICKER, block_rows=block_rows)
    )
    assert get_physical_plan(prepared.bars).count("Exchange") == shuffles
    assert_same_rows(prepared.bars, bars)


def test_no_block_exceeds_block_size_plus_overlap(bars, segmented):
    sizes_df = segmented.rolling(
        bars,
        lambda block, s: with_sql_columns(block, size=f"count(*) {s.whole()}"),
        before=5,
        after=2,
    )
    assert tuple(sizes_df.selectExpr("count(*)", "max(size)").first()) == (
        bars.count(),
        16 + 5 + 2,
    )


@pytest.mark.parametrize(
    "operator",
    [
        indicators.with_rsi,
        indicators.with_macd,
        indicators.with_keltner_channels,
        indicators.with_stochastic,
        examples.training_set,
        examples.held_out_set,
        examples.latest_rows,
        quality.gaps,
    ],
)
def test_segmented_bar_operators_match_unsegmented(bars, segmented, operator):
    expected = operator(bars, BY_TICKER)
    assert_same_rows(operator(bars, segmented).select(expected.columns), expected)


def test_segmented_period_sweep_matches_unsegmented(bars, segmented):
    assert_same_rows(
        sweep.sweep_periods(bars, [3, 40], segmented),
        sweep.sweep_periods(bars, [3, 40]),
    )


@pytest.mark.parametrize(
    "operator",
    [signals.crossovers, signals.breakouts, signals.squeezes, signals.market_breadth],
)
def test_segmented_signals_match_unsegmented(table, segmented, operator):
    assert_same_rows(operator(table, segmented), operator(table, BY_TICKER))


@pytest.mark.parametrize(
    "operator", [smoothing.exponential_macd, smoothing.wilder_indicators]
)
def test_segmented_recursive_smoothing_matches_unsegmented(spark, operator):
    prices = {
        "low_price": "9 + sin(id / 7)",
        "close_price": "10 + sin(id / 5)",
        "high_price": "11 + sin(id / 3)",
    }
    bars = with_sql_columns(
        spark.range(25_000),
        ticker="'A'",
        bar_date="date_from_unix_date(int(id))",
        **prices,
    )
    assert_same_rows(
        operator(bars, replace(BY_TICKER, block_rows=6000).sized_for(bars)),
        operator(bars),
    )


@pytest.mark.parametrize("operator", [history.bar_versions, history.snapshot_revisions])
def test_segmented_snapshot_history_matches_unsegmented(spark, odd_dir, operator):
    snapshots = Tables(spark, odd_dir).read("snapshot_bars")
    assert_same_rows(
        operator(snapshots, replace(history.BY_DOWNLOAD_TIME, block_rows=3)),
        operator(snapshots),
    )


def test_only_files_above_size_threshold_are_segmented(spark, monkeypatch):
    monkeypatch.setattr(bar_csv.BarFiles, "long_file_bytes", 100)
    files = bar_csv.BarFiles(
        spark.range(3).selectExpr(
            "string(id) AS file_name", "repeat('x', 99 + id) AS csv_text"
        )
    )
    assert [
        row.file_name for row in files.catalog.filter(files.series.long).collect()
    ] == ["2"]


@pytest.mark.parametrize("name", ["prediction_job", "union_series", "pooled_split"])
def test_queries_on_long_files_match_reference_sql(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(bar_csv.BarFiles, "long_file_bytes", 1000)
    monkeypatch.setattr(bar_csv, "BY_FILE", replace(bar_csv.BY_FILE, block_rows=32))
    monkeypatch.setattr(bar_csv, "CHUNK_LINES", 7)
    assert_same_rows(QUERIES[name](spark, odd_dir), run_reference_sql(odd_dir, name))
