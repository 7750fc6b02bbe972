"""Tests for recursive indicators, compared against pure-Python reference implementations."""

from dataclasses import replace
from itertools import accumulate, pairwise
from math import sin

import pyarrow as pa
import pytest

from quotemill.operators import smoothing
from quotemill.queries import indicators
from quotemill.series import BY_TICKER
from tests.helpers import assert_same_rows, collect_column, make_bars, load_series


def reference_ema(values, alpha):
    return list(
        accumulate(
            values, lambda previous, value: previous + alpha * (value - previous)
        )
    )


def test_exponential_macd(spark, odd_dir):
    expected = []
    for ticker, bars in load_series(odd_dir, needs=["close_price"]).items():
        fast_ema, slow_ema = (
            reference_ema([bar["close_price"] for bar in bars], 2 / (period + 1))
            for period in (12, 26)
        )
        signal_line = reference_ema(
            [fast - slow for fast, slow in zip(fast_ema, slow_ema)], 0.2
        )
        for bar, fast, slow, signal in zip(bars, fast_ema, slow_ema, signal_line):
            values = {
                "ema_12": fast,
                "ema_26": slow,
                "macd": fast - slow,
                "macd_signal": signal,
                "macd_histogram": fast - slow - signal,
            }
            expected.append({"ticker": ticker, "bar_date": bar["bar_date"], **values})
    assert_same_rows(
        indicators.exponential_macd(spark, odd_dir), pa.Table.from_pylist(expected)
    )


def test_wilder_indicators(spark, odd_dir):
    expected = []
    required_columns = ["high_price", "low_price", "close_price"]
    for ticker, bars in load_series(odd_dir, required_columns).items():
        highs, lows, closes = ([bar[name] for bar in bars] for name in required_columns)
        avg_gains = reference_ema(
            [
                max(close - prev_close, 0)
                for prev_close, close in zip(closes, closes[1:])
            ],
            1 / 14,
        )
        avg_losses = reference_ema(
            [
                max(prev_close - close, 0)
                for prev_close, close in zip(closes, closes[1:])
            ],
            1 / 14,
        )
        true_ranges = [
            max(high - low, abs(high - prev_close), abs(low - prev_close))
            for prev_close, high, low in zip(closes, highs[1:], lows[1:])
        ]
        rsi_values = [
            None,
            *(
                100 * gain / (gain + loss) if gain + loss else 0.0
                for gain, loss in zip(avg_gains, avg_losses)
            ),
        ]
        middle_band = reference_ema(
            [sum(prices) / 3 for prices in zip(highs, lows, closes)], 2 / 21
        )
        for bar, rsi, atr, middle in zip(
            bars, rsi_values, [None, *reference_ema(true_ranges, 1 / 14)], middle_band
        ):
            upper, lower = (
                (None, None) if atr is None else (middle + 2 * atr, middle - 2 * atr)
            )
            values = {
                "rsi": rsi,
                "atr": atr,
                "kc_middle": middle,
                "kc_upper": upper,
                "kc_lower": lower,
            }
            expected.append({"ticker": ticker, "bar_date": bar["bar_date"], **values})
    assert_same_rows(
        indicators.wilder_indicators(spark, odd_dir), pa.Table.from_pylist(expected)
    )


def test_blocks_starting_in_long_constant_price_run_match_full_history(spark):
    closes = [10 + sin(n / 5) * (n < 500 or n > 29_000) for n in range(30_000)]
    bars_df = make_bars(
        spark, A=[(*[close] * 4, 1) for close in closes], ONE=[(1, 1, 1, 1, 1)]
    )
    series = replace(BY_TICKER, block_rows=6000).sized_for(bars_df)
    for operator in (smoothing.exponential_macd, smoothing.wilder_indicators):
        assert_same_rows(operator(bars_df, series), operator(bars_df))

    price_changes = [close - prev_close for prev_close, close in pairwise(closes)]
    avg_gains, avg_losses = (
        reference_ema([max(sign * change, 0) for change in price_changes], 1 / 14)
        for sign in (1, -1)
    )
    expected = [
        100 * (gain / (gain + loss)) for gain, loss in zip(avg_gains, avg_losses)
    ]
    actual = collect_column(
        smoothing.wilder_indicators(bars_df, series).filter("ticker = 'A'"), "rsi"
    )
    assert actual[1:] == pytest.approx(expected, rel=1e-6)
