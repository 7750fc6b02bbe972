"""Tests for indicator formulas against hand-calculated values, and for their physical plans."""

from math import sqrt

import pytest

from quotemill.functions.sql import with_sql_columns
from quotemill.operators import indicators
from quotemill.queries.tables import Tables
from quotemill.schema import INDICATORS, MACD, MOVING_AVERAGES
from quotemill.series import SeriesSpec
from tests.helpers import assert_same_rows, collect_column, make_bars, get_physical_plan

FIVE = [
    (10, 11, 9, 10, 100),
    (10, 13, 10, 12, 200),
    (12, 13, 10, 11, 150),
    (14, 15, 14, 14, 300),
    (10, 10, 8, 9, 250),
]
RAMP = [(n, n + 1, n - 1, n, 1) for n in range(1, 61)]
FLAT = [(10, 10, 10, 10, 1)] * 30

FIVE_BARS_EXPECTED = {
    **dict.fromkeys((*MOVING_AVERAGES, "bb_middle"), [10, 11, 11, 11.75, 11.2]),
    **dict.fromkeys(MACD, [0] * 5),
    "rsi": [0, 99.990001, 66.666667, 83.333333, 45.454545],
    "bb_upper": [None, 13.828427, 13, 15.165650, 15.047077],
    "bb_lower": [None, 8.171573, 9, 8.334350, 7.352923],
    "bb_width": [None, 5.656854, 4, 6.831301, 7.694154],
    "atr": [None, 3, 3, 3.333333, 4],
    "kc_middle": [10, 10.833333, 11, 11.833333, 11.266667],
    "kc_upper": [None, 16.833333, 17, 18.5, 19.266667],
    "kc_lower": [None, 4.833333, 5, 5.166667, 3.266667],
    "stoch_k": [50, 62.5, 58.333333, 69.444444, 49.206349],
    "stoch_d": [50, 56.25, 56.944444, 63.425926, 58.994709],
}


@pytest.fixture(scope="module")
def table(spark):
    rows = (
        indicators.with_indicators(make_bars(spark, FIVE=FIVE, RAMP=RAMP, FLAT=FLAT))
        .orderBy("bar_date")
        .collect()
    )
    return lambda ticker, name: [row[name] for row in rows if row.ticker == ticker]


@pytest.mark.parametrize("name", INDICATORS)
def test_partial_window_frames(table, name):
    assert table("FIVE", name) == pytest.approx(FIVE_BARS_EXPECTED[name], abs=1e-6)


def test_full_window_frames(table):
    expected = {
        "ma_7": 57,
        "ma_14": 53.5,
        "ma_20": 50.5,
        "ma_50": 35.5,
        "macd": 7,
        "macd_signal": 7,
        "atr": 2,
    }
    expected |= {
        "rsi": 99.990001,
        "bb_width": 4 * sqrt(35),
        "stoch_k": 93.333333,
        "stoch_d": 93.333333,
    }
    assert {name: table("RAMP", name)[-1] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("name", ["rsi", "stoch_k", "stoch_d", "bb_width", "atr"])
def test_indicator_is_exactly_zero_for_flat_series(table, name):
    assert table("FLAT", name)[1:] == [0] * 29


@pytest.mark.parametrize(
    ("bar", "true_range"), [((14, None, 14, 14, 1), 3), ((14, 15, None, 14, 1), None)]
)
def test_true_range_requires_low_but_not_high(spark, bar, true_range):
    last_row = (
        indicators.with_atr(make_bars(spark, A=[*FIVE[:3], bar]))
        .orderBy("bar_date")
        .collect()[-1]
    )
    assert (last_row.true_range, last_row.atr) == (true_range, 3)


def test_keltner_channels_reuse_existing_atr_column(spark):
    bars = make_bars(spark, A=[*RAMP[:42], (43, 64, 42, 43, 1), *RAMP[43:]])
    assert collect_column(indicators.with_keltner_channels(bars), "kc_upper")[
        -1
    ] == pytest.approx(50.5 + 1 / 3 + 2 * 3)
    custom_atr_df = indicators.with_keltner_channels(with_sql_columns(bars, atr="7D"))
    assert collect_column(custom_atr_df, "kc_upper")[-1] == pytest.approx(
        50.5 + 1 / 3 + 2 * 7
    )


def test_periods_and_multipliers_are_configurable(spark):
    bars = make_bars(spark, A=FIVE)
    assert collect_column(
        indicators.with_moving_averages(bars, periods=[2]), "ma_2"
    ) == [10, 11, 11.5, 12.5, 11.5]
    assert collect_column(indicators.with_rsi(bars, period=2), "rsi")[
        -1
    ] == pytest.approx(37.5)
    bands = indicators.with_bollinger_bands(bars, period=2, multiplier=0.5)
    assert collect_column(bands, "bb_width")[-1] == pytest.approx(5 / sqrt(2))
    with pytest.raises(ValueError, match="period"):
        indicators.with_atr(bars, period=0)


def test_preserves_extra_columns_and_supports_custom_keys(spark):
    bars = with_sql_columns(make_bars(spark, A=FIVE), gain="'mine'").withColumnsRenamed(
        {"ticker": "my key", "bar_date": "at"}
    )
    result = indicators.with_indicators(
        bars, SeriesSpec(keys=("my key",), order=("at",))
    )
    assert result.columns == [*bars.columns, *INDICATORS]
    assert collect_column(result, "gain", order="at") == ["mine"] * 5


def test_indicators_have_no_lookahead(spark):
    actual = indicators.with_indicators(make_bars(spark, A=RAMP + FIVE)).filter(
        "volume = 1"
    )
    assert_same_rows(actual, indicators.with_indicators(make_bars(spark, A=RAMP)))


def test_pruning_input_bars_matches_filtering_full_result(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    predicate = "dayofyear(bar_date) % 120 = 0"
    assert_same_rows(
        indicators.with_indicators_where(tables.daily_bars(), predicate),
        tables.indicators().filter(predicate),
    )


def test_cleaning_and_all_indicators_use_one_shuffle_and_one_sort(spark, odd_dir):
    plan = get_physical_plan(Tables(spark, odd_dir).indicators())
    assert [
        plan.count(node) for node in ("Exchange hashpartitioning", "Sort [", "Window [")
    ] == [1, 1, 1 + 3]
    assert "SinglePartition" not in plan and "Python" not in plan


def test_ticker_filter_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(
        Tables(spark, odd_dir).indicators().filter("ticker = 'AAA'").select("ma_7")
    )
    assert "EqualTo(ticker,AAA)" in plan
    assert plan.count("avg(") == 1 and "high_price" not in plan
