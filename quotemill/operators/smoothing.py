"""Indicators with recursive smoothing, matching the definitions used by charting tools.

Each value depends on the previous result, which no window frame can express, so the recurrence runs
in pandas on one series at a time. Because it is linear, the blocks of a segmented series can be smoothed
in two passes: first independently, then seeded with the state accumulated over all preceding blocks.
"""

from collections.abc import Callable, Sequence
from sys import float_info

import pandas as pd
from pyspark.sql import DataFrame

from quotemill.functions.sql import (
    all_not_null,
    double_literal,
    with_sql_columns,
    quoted,
)
from quotemill.operators.formulas import GAIN, LOSS, TRUE_RANGE, TYPICAL_PRICE
from quotemill.series import BY_TICKER, SeriesSpec
from quotemill.workspace import materialize

# Smooths the value columns of a pandas DataFrame, using its first row as the initial state.
Smoother = Callable[[pd.DataFrame], pd.DataFrame]
_SMALLEST_NORMAL = float_info.min


def exponential_macd(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
) -> DataFrame:
    """Compute MACD from exponential moving averages, over the bars with a non-null close."""
    fast_alpha, slow_alpha, signal_alpha = (
        2 / (period + 1) for period in (fast, slow, signal)
    )

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        fast_ema = _exponential_moving_average(pdf["quick"], fast_alpha)
        slow_ema = _exponential_moving_average(pdf["steady"], slow_alpha)
        macd_line = fast_ema - slow_ema
        macd_line.iloc[0] = pdf["signal"].iloc[0]
        return pdf.assign(
            quick=fast_ema,
            steady=slow_ema,
            signal=_exponential_moving_average(macd_line, signal_alpha),
        )

    closes = bars.where("close_price IS NOT NULL").selectExpr(
        *series.identity,
        "double(close_price) AS quick",
        "double(close_price) AS steady",
        "0D AS signal",
    )
    return _smooth_per_series(closes, series, smooth).selectExpr(
        *series.identity,
        f"quick AS ema_{fast}",
        f"steady AS ema_{slow}",
        "quick - steady AS macd",
        "signal AS macd_signal",
        "quick - steady - signal AS macd_histogram",
    )


def wilder_indicators(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    period: int = 14,
    channel_period: int = 20,
    multiplier: float = 2,
) -> DataFrame:
    """Compute RSI, ATR and Keltner Channels with Wilder's smoothing, over bars with a non-null high, low and close."""
    alphas = dict.fromkeys(("gain", "loss", "atr"), 1 / period) | {
        "kc_middle": 2 / (channel_period + 1)
    }

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(
            **{
                name: _exponential_moving_average(pdf[name], alpha)
                for name, alpha in alphas.items()
            }
        )

    valid_bars = bars.where(all_not_null(("high_price", "low_price", "close_price")))
    inputs = with_sql_columns(
        series.with_previous(valid_bars, _previous="close_price"),
        gain=f"nvl2(_previous, {GAIN}, NULL)",
        loss=f"nvl2(_previous, {LOSS}, NULL)",
        atr=f"double({TRUE_RANGE})",
        kc_middle=TYPICAL_PRICE,
    )
    return _smooth_per_series(
        inputs.select(*series.identity, *alphas), series, smooth
    ).selectExpr(
        *series.identity,
        "if(gain + loss = 0, 0D, 100 * (gain / (gain + loss))) AS rsi",
        "atr",
        "kc_middle",
        f"kc_middle + {double_literal(multiplier)} * atr AS kc_upper",
        f"kc_middle - {double_literal(multiplier)} * atr AS kc_lower",
    )


def _exponential_moving_average(values: pd.Series, alpha: float) -> pd.Series:
    """Compute the EMA with smoothing factor ``alpha``, seeded with the first value."""
    return values.ewm(alpha=alpha, adjust=False).mean()


def _smooth_per_series(
    df: DataFrame, series: SeriesSpec, smooth: Smoother
) -> DataFrame:
    """Smooth all columns of ``df`` except the series' identity columns."""
    order_columns = list(series.order)
    value_columns = df.drop(*series.identity).columns
    if series.segment is None:
        return df.groupBy(*series.keys).applyInPandas(
            lambda pdf: smooth(pdf.sort_values(order_columns)), df.schema
        )
    if series.long:
        return series.apart(
            df, lambda subset, spec: _smooth_per_series(subset, spec, smooth)
        )

    def smooth_from_state(
        state: Sequence[float] | None, inputs: pd.DataFrame
    ) -> pd.DataFrame:
        if state is None:
            return smooth(inputs)
        return smooth(
            pd.concat([pd.DataFrame([state], [-1], value_columns), inputs])
        ).iloc[1:]

    def compute_partial_state(block: pd.DataFrame) -> pd.DataFrame:
        """Compute the contribution of the block's own rows to its final state."""
        initial_state = [0.0] * len(value_columns) if block["_block"].iloc[0] else None
        final_state = smooth_from_state(
            initial_state, block.sort_values(order_columns)[value_columns]
        ).iloc[-1]
        return (
            block[block_keys]
            .head(1)
            .assign(_rows=len(block), _state=[final_state.tolist()])
        )

    def propagate_states(partials: pd.DataFrame) -> pd.DataFrame:
        """Accumulate the partial states into the initial state of each following block."""
        partials = partials.sort_values("_block")
        states = []
        for num_rows, state in zip(partials["_rows"], partials["_state"]):
            if states:
                decayed = (
                    smooth_from_state(
                        states[-1], pd.DataFrame(0.0, range(num_rows), value_columns)
                    )
                    .iloc[-1]
                    .to_numpy()
                )
                # Decay stalls at a subnormal value instead of reaching zero; avoid double-counting that residual.
                state = state + decayed * (
                    (abs(decayed) >= _SMALLEST_NORMAL) | (state == 0)
                )
            states.append(state)
        return partials.assign(_block=partials["_block"] + 1, _state=states)

    def smooth_block(block: pd.DataFrame, initial_state: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(order_columns).drop(columns="_block")
        return block.assign(
            **smooth_from_state(
                next(iter(initial_state["_state"]), None), block[value_columns]
            )
        )

    block_keys = [*series.keys, "_block"]
    numbered = series.running_total(df, "_position", "_length")
    block_expr = f"(_position - 1) DIV {max(series.block_rows, 2)} AS _block"
    blocks = materialize(
        numbered.selectExpr(*map(quoted, df.columns), block_expr), "blocks"
    )
    state_schema = f"{blocks.select(*block_keys).schema.toDDL()}, _rows bigint, _state array<double>"
    partial_states = blocks.groupBy(*block_keys).applyInPandas(
        compute_partial_state, state_schema
    )
    initial_states = partial_states.groupBy(*series.keys).applyInPandas(
        propagate_states, state_schema
    )
    return (
        blocks.groupBy(*block_keys)
        .cogroup(initial_states.groupBy(*block_keys))
        .applyInPandas(smooth_block, df.schema)
    )
