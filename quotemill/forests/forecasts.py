"""Point-in-time and multi-step forecasts, rankings and explanations from saved forests."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotemill.forests.scoring import Scorer
from quotemill.functions.sql import (
    with_sql_columns,
    create_small_dataframe,
    aggregate_by,
    string_array_literal,
)
from quotemill.operators.cleaning import with_finite_values
from quotemill.operators.evaluation import ERROR
from quotemill.operators.examples import IS_COMPLETE, latest_stored_rows, recent_bars
from quotemill.operators.indicators import LOOKBACK, with_indicators
from quotemill.operators.joins import find_next_event_times_after_day
from quotemill.operators.ordering import estimate_range_count, with_cumulative_offset
from quotemill.schema import OHLCV, PREDICTION, PRICES
from quotemill.series import BY_SNAPSHOT, BY_TICKER, SeriesSpec
from quotemill.workspace import materialize

# Number of forecast steps per query plan before the lineage is truncated.
_STEPS_PER_PLAN = 5
# Number of moves a task buffers before pruning those that cannot rank in the top or bottom N.
_MAX_BUFFERED_MOVES = 500_000


def as_of_forecasts(
    archive: DataFrame, scorer: Scorer, series: SeriesSpec = BY_SNAPSHOT
) -> DataFrame:
    """Forecast from each snapshot's last complete bar, using the model that was active at snapshot time."""
    active_model_id = scorer.id_in_force("snapshot_at")
    scored = scorer.predict_by_model(
        with_sql_columns(latest_stored_rows(archive, series), model_id=active_model_id),
        "forecast",
    )
    forecasts = scored.selectExpr(
        *series.keys, "bar_date AS last_date", "close_price AS last_close", "forecast"
    )
    return with_sql_columns(
        archive.select(*series.keys).distinct(), model_id=active_model_id
    ).join(forecasts, list(series.keys), "left")


def realised_errors(forecasts: DataFrame, archive: DataFrame) -> DataFrame:
    """Evaluate ``as_of_forecasts`` against the next closed bar observed in a later snapshot.

    Each snapshot is aggregated to its latest closed bar date, which is enough to identify the snapshot
    containing a forecast's actual value. Bars are then looked up in that snapshot only.
    """
    snapshot_keys = ["ticker", "snapshot_at"]
    lookup_keys = ["ticker", "seen_at", "last_date"]
    forecasts = materialize(
        forecasts.filter("model_id IS NOT NULL AND last_date IS NOT NULL"), "forecasts"
    )
    closed_bars = with_finite_values(archive).filter(
        "close_price IS NOT NULL AND bar_date < date(snapshot_at)"
    )
    latest_dates = aggregate_by(closed_bars, snapshot_keys, last_date="max(bar_date)")
    next_snapshots = find_next_event_times_after_day(
        forecasts, latest_dates, ["ticker"], "snapshot_at", "last_date"
    )
    matched_forecasts = materialize(
        forecasts.join(
            next_snapshots.withColumnRenamed("next_time", "seen_at"), snapshot_keys
        ),
        "settled",
    )

    cutoff_dates = aggregate_by(
        matched_forecasts, lookup_keys[:2], after="min(last_date)"
    )
    closes = closed_bars.selectExpr(
        "ticker", "snapshot_at AS seen_at", "bar_date", "close_price"
    )
    candidates = (
        closes.join(cutoff_dates, lookup_keys[:2]).filter("bar_date > after").distinct()
    )
    observed_bars = (
        matched_forecasts.select(*lookup_keys)
        .distinct()
        .join(candidates, lookup_keys[:2])
    )
    actuals = aggregate_by(
        observed_bars.filter("bar_date > last_date"),
        lookup_keys,
        actual_date="min(bar_date)",
        actual="min_by(close_price, bar_date)",
    )
    return matched_forecasts.join(actuals, lookup_keys, "left").selectExpr(
        *snapshot_keys,
        "model_id",
        "last_date",
        "forecast",
        "seen_at",
        "actual_date",
        "actual",
        "actual - forecast AS residual",
        "actual - last_close AS naive_residual",
    )


def multi_step_forecasts(
    stored_bars: DataFrame,
    scorer: Scorer,
    steps: int = 5,
    series: SeriesSpec = BY_TICKER,
) -> DataFrame:
    """Recursively forecast ``steps`` bars ahead for each series whose last bar is complete.

    Each forecast is appended as a synthetic bar, with the last observed volume, before the next step is
    predicted. Only bars within the indicators' lookback window are used.
    """
    lookback_bars = series.latest(
        recent_bars(stored_bars, series, where="true"), LOOKBACK + 1
    )
    bars = lookback_bars.selectExpr(
        *series.keys, "1 - recency AS step", "bar_date", *OHLCV
    )
    by_step = SeriesSpec(series.keys, ("step",))
    current_bar_expr = f"struct(step, {', '.join(PRICES)})"
    next_bar_expr = f"struct(step + 1 AS step, {', '.join(f'_forecast AS {name}' for name in PRICES)})"
    for step in range(steps):
        if step and step % _STEPS_PER_PLAN == 0:
            bars = materialize(bars, "steps")
        model_id = f"if(step = {step} AND {IS_COMPLETE}, {scorer.newest_id}, NULL)"
        features_df = with_indicators(by_step.distribute(bars), by_step)
        scored = scorer.predict_by_model(
            with_sql_columns(features_df, model_id=model_id), "_forecast"
        )
        explode_expr = f"inline(nvl2(_forecast, array({current_bar_expr}, {next_bar_expr}), array({current_bar_expr})))"
        bars = scored.selectExpr(*series.keys, "bar_date", "volume", explode_expr)
    return bars.filter("step > 0").selectExpr(
        *series.keys, "step", "bar_date AS last_date", "close_price AS forecast"
    )


def top_moves(scored: DataFrame, count: int = 10) -> DataFrame:
    """Return the tickers with the highest ('top') and lowest ('bottom') predicted return for each day."""
    moves = with_sql_columns(
        scored.filter("close_price > 0"),
        expected_return=f"{PREDICTION} / close_price - 1",
    )
    moves = moves.selectExpr(
        "bar_date",
        "ticker",
        "close_price",
        "expected_return",
        "round(expected_return, 9) _level",
    )
    candidates = moves.mapInArrow(
        partial(_prefilter_top_moves, count), moves.schema
    ).selectExpr("*", "stack(2, 'top', -_level, 'bottom', _level) AS (side, _order)")
    ranked = with_sql_columns(
        candidates,
        move_rank="row_number() OVER (PARTITION BY bar_date, side ORDER BY _order, ticker)",
    )
    top_ranked = ranked.filter(f"move_rank <= {count:d}")
    return top_ranked.select(
        "bar_date", "side", "move_rank", "ticker", "close_price", "expected_return"
    )


def with_prediction_spread(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add the prediction and the count, range, median and standard deviation of the per-tree predictions."""
    tree_predictions = with_sql_columns(
        scorer.with_tree_values(df),
        _values="sort_array(tree_values)",
        trees="size(tree_values)",
    )
    stats = with_sql_columns(
        tree_predictions,
        _mean="aggregate(_values, 0D, (sum, value) -> sum + value) / trees",
        tree_min="_values[0]",
        tree_median="(_values[int((trees - 1) / 2)] + _values[int(trees / 2)]) / 2",
        tree_max="_values[trees - 1]",
    )
    return with_sql_columns(
        stats,
        **{PREDICTION: "least(greatest(_mean, tree_min), tree_max)"},
        tree_stddev="sqrt(aggregate(_values, 0D, (sum, value) -> sum + (value - _mean) * (value - _mean)) / trees)",
    ).drop("tree_values", "_values", "_mean")


def attributions(df: DataFrame, scorer: Scorer, keep: Sequence[str]) -> DataFrame:
    """Return one row per input row and model feature, with that feature's contribution to the prediction."""
    feature_names = string_array_literal(scorer.features)
    return scorer.with_contributions(df).selectExpr(
        *keep,
        "base_value",
        f"inline(arrays_zip({feature_names}, contributions)) AS (feature, contribution)",
    )


def permutation_importance(
    examples: DataFrame,
    scorer: Scorer,
    key_cols: Sequence[str] = BY_TICKER.identity,
    seed: int = 42,
) -> DataFrame:
    """Compute the increase in mean absolute error when each feature in turn is permuted across all examples.

    Joining two independent random orderings on row number gives a uniform permutation of the whole
    table. The orderings come from hashes of ``key_cols``, so they are deterministic across retries and reruns.
    """
    features = scorer.features
    baseline = scorer.predict(examples).selectExpr(
        *key_cols, *features, "target", f"abs({ERROR}) AS _base_error"
    )
    baseline = materialize(baseline, "examples")
    bucket_expr = (
        f"int(shiftright(shiftright(_draw, 32) * {estimate_range_count(baseline)}, 31))"
    )

    def assign_random_row_numbers(salt: int) -> DataFrame:
        hashed = with_sql_columns(
            baseline,
            _draw=f"shiftrightunsigned(xxhash64({seed:d}L, {salt}, {', '.join(key_cols)}), 1)",
        )
        return with_cumulative_offset(
            hashed, ("_draw", *key_cols), "_number", "1", bucket_expr
        )[0]

    replacements = assign_random_row_numbers(1).selectExpr(
        "_number", *(f"{name} AS _other_{name}" for name in features)
    )
    variants = with_sql_columns(
        assign_random_row_numbers(2).join(replacements, "_number"),
        feature=f"explode({string_array_literal(features)})",
    )
    permuted = with_sql_columns(
        variants,
        **{name: f"if(feature = '{name}', _other_{name}, {name})" for name in features},
    )
    errors = aggregate_by(
        scorer.predict(permuted),
        ["feature"],
        examples="count(*)",
        base_mae="avg(_base_error)",
        mae_increase=f"avg(abs({ERROR}) - _base_error)",
    )
    feature_names_df = create_small_dataframe(
        examples.sparkSession, [(name,) for name in features], "feature string"
    )
    return with_sql_columns(
        feature_names_df.join(errors, "feature", "left"),
        examples="coalesce(examples, 0)",
    )


def _prefilter_top_moves(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune each partition's moves incrementally, so the final sort scales with days rather than tickers."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_MOVES:
            buffer = _select_extreme_moves(buffer, count)
            if sum(map(len, buffer)) >= _MAX_BUFFERED_MOVES * 0.75:
                yield from buffer
                buffer = []
    if buffer:
        yield from _select_extreme_moves(buffer, count)


def _select_extreme_moves(
    batches: Sequence[pa.RecordBatch], count: int
) -> list[pa.RecordBatch]:
    """Drop moves that cannot rank in their day's top or bottom ``count``."""
    moves = pa.Table.from_batches(batches).combine_chunks()
    day_ids = (
        moves["bar_date"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    # Arrow sorts nulls and NaN last, so they never displace other rows. Keep them all for Spark to rank.
    keep_mask = np.array(
        pc.or_(moves["_level"].is_null(nan_is_null=True), moves["ticker"].is_null())
    )
    for direction in ("descending", "ascending"):
        sort_keys = [
            ("bar_date", "ascending"),
            ("_level", direction),
            ("ticker", "ascending"),
        ]
        sorted_indices = pc.sort_indices(moves, sort_keys).to_numpy()
        positions = np.arange(len(sorted_indices))
        day_starts = np.maximum.accumulate(
            np.where(np.diff(day_ids[sorted_indices], prepend=-1), positions, 0)
        )
        keep_mask[sorted_indices[positions - day_starts < count]] = True
    return moves.filter(keep_mask).to_batches()
