"""Tests for feature completeness, labels, train/test splits and optimized latest-row lookups."""

import pytest

from quotemill.functions.sql import all_not_null
from quotemill.operators import examples
from quotemill.queries.tables import Tables
from quotemill.schema import FEATURES
from quotemill.series import BY_TICKER
from tests.helpers import assert_same_rows, with_read_counter, make_bars


def make_rising_bars(count):
    return [(n, n + 1, n - 1, n, 1) for n in range(1, count + 1)]


def test_completeness_check_matches_null_check_on_all_features(spark, odd_dir):
    checks_df = (
        Tables(spark, odd_dir)
        .indicators()
        .selectExpr(examples.IS_COMPLETE, all_not_null(FEATURES))
    )
    assert set(map(tuple, checks_df.collect())) == {(True, True), (False, False)}


def test_holds_out_20_percent_rounded_up_and_labels_within_series(spark):
    rows = examples.training_set(
        make_bars(
            spark,
            A=make_rising_bars(7),
            B=make_rising_bars(12),
            C=make_rising_bars(13),
            D=make_rising_bars(3),
            E=make_rising_bars(17),
        )
    ).collect()
    test_rows = sorted(row for row in rows if row.split == "test")
    test_closes = {
        ticker: [row.close_price for row in test_rows if row.ticker == ticker]
        for ticker in "ABCDE"
    }
    assert test_closes == {
        "A": [6],
        "B": [10, 11],
        "C": [10, 11, 12],
        "D": [2],
        "E": [14, 15, 16],
    }
    assert all(row.target == row.close_price + 1 for row in rows)


def test_split_fraction_is_exact_and_validated(spark):
    split_df = examples.with_split(
        make_bars(spark, A=make_rising_bars(100)), test_fraction=0.07
    )
    assert split_df.filter("split = 'test'").count() == 7
    with pytest.raises(ValueError, match="fraction"):
        examples.with_split(split_df, test_fraction=1.5)


def test_latest_rows_handle_duplicates_and_many_trailing_nulls(spark):
    bars = make_bars(
        spark,
        PLAIN=make_rising_bars(200),
        BLANK_END=make_rising_bars(80) + [(None,) * 5] * 90,
        COPIED=make_rising_bars(201),
        SHORT=make_rising_bars(2),
    )
    duplicates = (
        bars.filter("close_price = 201")
        .selectExpr("*", "explode(sequence(1, 300)) AS copy")
        .drop("copy")
    )
    expected = BY_TICKER.latest(examples.complete_rows(bars), 3)
    assert_same_rows(
        examples.latest_stored_rows(bars.union(duplicates), count=3).select(
            expected.columns
        ),
        expected,
    )


def test_assembles_available_features_in_canonical_order(spark):
    bars = make_bars(spark, A=[(1, 2, 3, 4, 5), (1, None, 3, 4, 5), (1, 2, 3, None, 5)])
    matrix, names = examples.assemble_features(
        bars.select("volume", "ticker", "close_price", "open_price")
    )
    assert names == ["open_price", "close_price", "volume"]
    assert [row.features for row in matrix.collect()] == [[1, 4, 5]] * 2


def test_latest_rows_use_one_scan_when_recent_bars_suffice(spark):
    bars, rows_read = with_read_counter(
        make_bars(spark, A=[(n, n + 1, n - 1, n, 1) for n in range(300)])
    )
    assert [row.close_price for row in examples.latest_stored_rows(bars).collect()] == [
        299
    ]
    assert rows_read.value == 300
