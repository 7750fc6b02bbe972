"""Tests for signals, weekly bars, the archive and as-of forecasts using synthetic rows and hand-computed results."""

from datetime import datetime

import pytest

from quotemill.forests import forecasts
from quotemill.forests.scoring import Scorer, StoredModel
from quotemill.functions.sql import with_sql_columns, create_small_dataframe
from quotemill.operators import evaluation, history, signals
from quotemill.queries.indicators import weekly_indicators
from quotemill.schema import INDICATORS, PREDICTION, TABLE_SCHEMAS
from quotemill.series import SeriesSpec
from tests import odd_lake
from tests.helpers import day, make_bars

NAN = float("nan")
parametrize_series = pytest.mark.parametrize(
    "series",
    [SeriesSpec(), SeriesSpec(block_rows=2).segmented_by_day()],
    ids=["whole", "cut"],
)


def table(spark, **columns):
    """Build bars for one ticker on consecutive days. Unspecified indicators are null."""
    rows = [
        ("A", day(offset), *values)
        for offset, values in enumerate(zip(*columns.values(), strict=True))
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "ticker string, bar_date date, "
        + ", ".join(f"{name} double" for name in columns),
    )
    return with_sql_columns(
        df,
        **{
            name: "double(NULL)"
            for name in ("close_price", *INDICATORS)
            if name not in columns
        },
    )


def day_timestamp(offset):
    return datetime.combine(day(offset), datetime.min.time())


def make_archive(spark, snapshots, volumes=None):
    """Build a snapshot_bars DataFrame from {snapshot_day: {bar_day: price}}, duplicating every row."""
    rows = [
        (
            "A",
            day_timestamp(snapshot_day),
            day(bar_day),
            *[price] * 4,
            (volumes or {}).get(snapshot_day, 10),
            0.0,
            0.0,
            None,
        )
        for snapshot_day, prices in snapshots.items()
        for bar_day, price in prices.items()
    ]
    return create_small_dataframe(spark, rows * 2, TABLE_SCHEMAS["snapshot_bars"])


def collect_sorted(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_crossover_requires_difference_above_tolerance(spark):
    bars_df = table(
        spark, ma_20=[1, 0, 2, 1e-10, None, -1, -1e-9, -2, 2e-9], ma_50=[0] * 9
    )
    actual = collect_sorted(
        signals.crossovers(bars_df), "bar_date", "line_pair", "direction"
    )
    assert actual == [(day(5), "ma", "down"), (day(8), "ma", "up")]


def test_breakout_is_first_close_outside_band(spark):
    bars_df = table(
        spark,
        close_price=[11, 12, 10, 11, 4, 3, None, 3, 5],
        bb_upper=[10] * 9,
        bb_lower=[5] * 9,
    )
    expected = [(0, "above", 10), (3, "above", 10), (4, "below", 5), (7, "below", 5)]
    assert collect_sorted(signals.breakouts(bars_df), "bar_date", "side", "edge") == [
        (day(n), *rest) for n, *rest in expected
    ]


def test_squeeze_ends_when_bands_touch_or_are_null(spark):
    upper_band = [8, 7, 9, 8, None, 8, 6]
    bars_df = table(
        spark,
        bb_upper=upper_band,
        bb_width=upper_band,
        bb_lower=[0] * 7,
        kc_upper=[9] * 7,
        kc_lower=[-1] * 7,
    )
    assert collect_sorted(
        signals.squeezes(bars_df),
        "start_date",
        "end_date",
        "bars",
        "min_width",
        "ongoing",
    ) == [
        (day(0), day(1), 2, 7, False),
        (day(3), day(3), 1, 8, False),
        (day(5), day(6), 2, 6, True),
    ]


def test_market_breadth_uses_strict_inequalities_and_never_compares_across_null_close(
    spark,
):
    bars_df = table(
        spark,
        close_price=[5, 5, None, 6, 4],
        ma_50=[5, 4, 4, None, 5],
        rsi=[70, 70.1, 99, 30, 29.9],
    )
    columns = (
        "bar_date",
        "advancing",
        "declining",
        "above_ma_50",
        "overbought",
        "oversold",
    )
    expected = [
        (0, 0, 0, 0, 0, 0),
        (1, 0, 0, 1, 1, 0),
        (3, 0, 0, 0, 0, 0),
        (4, 0, 1, 0, 0, 1),
    ]
    assert collect_sorted(signals.market_breadth(bars_df), *columns) == [
        (day(n), *rest) for n, *rest in expected
    ]


def test_zones_include_lower_bound_and_last_zone_includes_100(spark):
    bars_df = table(
        spark,
        close_price=[10, 10, 10, 10, 0],
        target=[11, 10, 8, 13, 1],
        rsi=[9.99, 10, 90, 100, 50],
    )
    zones_df = signals.compute_zone_outcomes(bars_df).filter("oscillator = 'rsi'")
    actual = collect_sorted(
        zones_df, "zone_no", "examples", "rises", "falls", "mean_return"
    )
    assert actual == [
        pytest.approx(row)
        for row in [(0, 1, 1, 0, 0.1), (1, 1, 0, 0, 0), (9, 2, 1, 1, 0.05)]
    ]


def test_market_screen_uses_latest_valid_bar_and_ranks_ties_equally(spark):
    closes = {"A": [8, 10], "B": [8, 10, 0], "C": [10, 5], "ONE": [7]}
    bars_df = make_bars(
        spark,
        **{
            ticker: [(*[close] * 4, 1) for close in ticker_closes]
            for ticker, ticker_closes in closes.items()
        },
    )
    actual = collect_sorted(
        signals.build_market_screen(bars_df),
        "ticker",
        "bar_date",
        "atr_percent",
        "rsi_rank",
        "atr_rank",
    )
    assert actual == [
        ("A", day(1), 20, 1, 2),
        ("B", day(1), 20, 1, 2),
        ("C", day(1), 100, 3, 1),
    ]


def test_weekly_bars_span_monday_to_sunday_and_skip_missing_values(spark, tmp_path):
    bars = {
        0: (None, 5, 2, 3, 10),
        2: (4, NAN, 1, 6, None),
        6: (7, 9, 3, None, 5),
        7: (None, None, None, 8, None),
    }
    bars[28] = (1, 2, 1, 1, 0)
    odd_lake.write(
        tmp_path,
        {
            "daily_bars": [
                ("A", day(n), *bar, 0.0, 0.0, None) for n, bar in bars.items()
            ]
            * 2
        },
    )
    weekly_df = weekly_indicators(spark, str(tmp_path))
    assert collect_sorted(weekly_df, *weekly_df.columns[1:9]) == [
        (day(0), 3, 4, 9, 1, 6, 15, 6),
        (day(7), 1, None, None, None, 8, None, 7),
        (day(28), 1, 1, 2, 1, 1, 0, 5),
    ]


REVISED_SNAPSHOTS = {
    10: {1: 5.0, 2: None},
    11: {2: NAN, 3: 7.0},
    12: {1: 5.0, 3: 8.0},
    13: {1: 5.0, 3: 8.0},
    14: {3: 7.0},
}


def test_missing_bar_keeps_version_open_and_reverted_value_starts_new_version(spark):
    versions_df = history.bar_versions(make_archive(spark, REVISED_SNAPSHOTS))
    assert collect_sorted(
        versions_df,
        "bar_date",
        "version_no",
        "valid_from",
        "valid_to",
        "snapshots",
        "close_price",
    ) == [
        (day(1), 1, day_timestamp(10), None, 3, 5),
        (day(2), 1, day_timestamp(10), None, 2, None),
        (day(3), 1, day_timestamp(11), day_timestamp(12), 1, 7),
        (day(3), 2, day_timestamp(12), day_timestamp(14), 2, 8),
        (day(3), 3, day_timestamp(14), None, 1, 7),
    ]


def test_revisions_compare_consecutive_snapshots(spark):
    revisions_df = history.snapshot_revisions(make_archive(spark, REVISED_SNAPSHOTS))
    assert collect_sorted(revisions_df, *revisions_df.columns[1:]) == [
        (day_timestamp(10), None, 2, 0, 0, 0, None, False),
        (day_timestamp(11), day_timestamp(10), 1, 1, 0, 1, None, False),
        (day_timestamp(12), day_timestamp(11), 1, 1, 1, 0, day(3), False),
        (day_timestamp(13), day_timestamp(12), 0, 0, 0, 2, None, True),
        (day_timestamp(14), day_timestamp(13), 0, 1, 1, 0, day(3), False),
    ]


@pytest.mark.parametrize("block_rows", [50_000, 1])
def test_older_bars_are_rescaled_by_median_ratios_of_completed_bars(spark, block_rows):
    snapshots = {
        4: {0: 100.0, 1: 100.0, 2: 100.0, 3: 0.0, 4: 1.0},
        6: {1: 40.0, 2: 60.0, 3: 50.0, 4: 50.0, 5: 50.0},
        7: {3: 10.0, 4: 10.0, 5: 49.0},
        9: {8: None},
    }
    snapshot_series = SeriesSpec(("ticker",), ("snapshot_at",), block_rows=block_rows)
    adjusted_df = history.build_adjusted_history(
        make_archive(spark, snapshots, volumes={4: 5, 7: 0}), snapshot_series
    )
    expected = [
        (0.1, 10, 10),
        (0.2, 8, 10),
        (0.2, 12, 10),
        (1, 10, 0),
        (1, 10, 0),
        (1, 49, 0),
        (1, None, 10),
    ]
    actual = collect_sorted(
        adjusted_df, "bar_date", "price_factor", "close_price", "volume"
    )
    assert [row[1:] for row in actual] == [pytest.approx(row) for row in expected]


def test_as_of_forecasts_use_active_model_and_are_evaluated_on_next_completed_close(
    spark,
):
    models = [
        StoredModel(model_id, day_timestamp(model_id), ["rsi"], {model_id: 1})
        for model_id in (3, 6)
    ]
    single_leaf_trees = [
        (model_id, model_id, [(None, None, None, None, 10.0 * model_id, 1, 0.0)])
        for model_id in (3, 6)
    ]
    snapshots = {
        2: {0: 20.0, 1: 21.0},
        3: {0: 20.0, 1: 21.0, 2: 22.0, 3: None},
        4: {3: NAN, 4: 99.0},
        6: {4: 24.0, 5: 25.0},
        7: {3: 23.0},
    }
    archive_df = make_archive(spark, snapshots)
    forecasts_df = forecasts.as_of_forecasts(
        archive_df,
        Scorer(
            models,
            create_small_dataframe(
                spark, single_leaf_trees, TABLE_SCHEMAS["forest_trees"]
            ),
        ),
    )
    assert collect_sorted(
        forecasts_df, "snapshot_at", "model_id", "last_date", "last_close", "forecast"
    ) == [
        (day_timestamp(2), None, day(1), 21, None),
        (day_timestamp(3), 3, day(2), 22, 30),
        (day_timestamp(4), 3, None, None, None),
        (day_timestamp(6), 6, day(5), 25, 60),
        (day_timestamp(7), 6, None, None, None),
    ]
    errors_df = forecasts.realised_errors(forecasts_df, archive_df)
    assert collect_sorted(
        errors_df,
        "snapshot_at",
        "seen_at",
        "actual_date",
        "actual",
        "residual",
        "naive_residual",
    ) == [
        (day_timestamp(3), day_timestamp(6), day(4), 24, -6, 2),
        (day_timestamp(6), None, None, None, None, None),
    ]


@parametrize_series
def test_backtest_compounds_held_returns_and_floors_peak_equity_at_one(spark, series):
    closes = [10, 5, 20, 0, 10, 10]
    targets = [5, 20, 10, 10, 20, 8]
    bars_df = table(
        spark,
        close_price=closes,
        target=targets,
        **{PREDICTION: [11, 6, 20, 5, 10 + 1e-10, 11]},
    )
    actual = collect_sorted(
        evaluation.backtest(bars_df, series),
        "bar_date",
        "held",
        "equity",
        "hold_equity",
        "drawdown",
    )
    expected = [
        (True, 0.5, 0.5, 0.5),
        (True, 2, 2, 0),
        (False, 2, 1, 0),
        (False, 2, 2, 0),
        (True, 1.6, 1.6, 0.2),
    ]
    assert [row[1:] for row in actual] == [pytest.approx(row) for row in expected]
