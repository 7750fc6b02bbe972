"""Profiling of the model's input: row counts, distributions, correlations and drift."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.sql import (
    double_literal,
    with_sql_columns,
    create_small_dataframe,
    aggregate_by,
)
from quotemill.operators.cleaning import with_finite_values
from quotemill.operators.examples import (
    IS_COMPLETE,
    IS_EXAMPLE,
    held_out_count,
    with_target,
)
from quotemill.operators.indicators import with_atr
from quotemill.operators.signals import NOISE_TOLERANCE
from quotemill.schema import FEATURES, OHLCV
from quotemill.series import BY_TICKER, SeriesSpec
from quotemill.workspace import materialize

VARIABLES = (*FEATURES, "target")

_MOMENTS_SCHEMA = """first_name string, second_name string, n bigint, mean_x double, mean_y double,
    xx double, yy double, xy double"""


def count_by_stage(raw_bars: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Count the rows and series remaining at each stage from raw bars to the train/test split, in one pass."""
    value_aggs = {name: f"first({name})" for name in OHLCV}
    bars = aggregate_by(
        with_finite_values(raw_bars), series.identity, copies="count(*)", **value_aggs
    )
    per_series = aggregate_by(
        with_atr(with_target(bars, series), series),
        series.keys,
        stored="sum(copies)",
        processed="count(*)",
        complete=f"count_if({IS_COMPLETE})",
        labelled=f"count_if({IS_EXAMPLE})",
    )
    test_count = held_out_count("labelled")
    stages = ("stored", "processed", "complete", "labelled", "train", "test")
    totals = ", ".join(
        f"struct('{name}', coalesce(sum({name}), 0), count_if({name} > 0))"
        for name in stages
    )
    summary = with_sql_columns(
        per_series, train=f"labelled - {test_count}", test=test_count
    ).selectExpr(f"array({totals}) AS stages")
    return summary.selectExpr("inline(stages) AS (stage, row_count, tickers)")


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Compute approximate percentiles of each column, with a rank error of at most n / ``accuracy``."""
    probabilities = ", ".join(
        double_literal(percentile / 100) for percentile in percentiles
    )
    unpivoted = df.selectExpr(_stack(columns, "double({0})", "feature, value"))
    quantiles = aggregate_by(
        _with_feature_placeholders(unpivoted, columns),
        ["feature"],
        value_count="count(value)",
        found=f"percentile_approx(value, array({probabilities}), {accuracy:d})",
    )
    exploded = quantiles.selectExpr(
        "*", f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, pct)"
    )
    return exploded.selectExpr(
        "feature", "pct", "value_count", "found[place] AS quantile_value"
    )


def compute_drift(
    examples: DataFrame,
    keys: Sequence[str] = ("ticker",),
    columns: Sequence[str] = VARIABLES,
) -> DataFrame:
    """Compute each column's mean and stddev by split, and count test values outside their series' training range."""
    examples = materialize(examples.select(*keys, "split", *columns), "drift")
    train = examples.filter("split = 'train'")
    test = examples.filter("split = 'test'")
    train_ranges = aggregate_by(
        train,
        keys,
        **{
            f"{agg}_{name}": f"{agg}({name})"
            for name in columns
            for agg in ("min", "max")
        },
    )
    train_values = train.selectExpr(_stack(columns, "double({0})", "feature, train"))
    test_values = test.join(train_ranges, list(keys), "left").selectExpr(
        _stack(
            columns,
            "double({0}), double(min_{0}), double(max_{0})",
            "feature, test, low, high",
        )
    )
    return aggregate_by(
        _with_feature_placeholders(
            train_values.unionByName(test_values, allowMissingColumns=True), columns
        ),
        ["feature"],
        train_mean="avg(train)",
        test_mean="avg(test)",
        train_stddev="stddev_samp(train)",
        test_stddev="stddev_samp(test)",
        compared="count(low)",
        above_range=f"count_if(test - high > {NOISE_TOLERANCE})",
        below_range=f"count_if(low - test > {NOISE_TOLERANCE})",
    )


def compute_correlations(
    df: DataFrame, columns: Sequence[str] = VARIABLES
) -> DataFrame:
    """Compute the Pearson correlation for each pair of columns. The columns must not contain nulls.

    One matrix product per batch replaces hundreds of ``corr`` aggregates. The centred sums are merged
    with the Chan-Golub-LeVeque parallel algorithm, which avoids precision loss when means are large.
    """
    names = sorted(columns)
    pair_keys = ["first_name", "second_name"]
    values = df.selectExpr(*(f"double({name}) AS {name}" for name in names))
    batch_moments = materialize(
        values.mapInArrow(_compute_centred_sums, _MOMENTS_SCHEMA), "moments"
    )
    # Keep the mean exact when all batch means are equal, or rounding would give a constant column non-zero variance.
    mean_template = (
        "if(min(mean_{0}) = max(mean_{0}), min(mean_{0}), sum(n * mean_{0}) / sum(n))"
    )
    global_means = aggregate_by(
        batch_moments,
        pair_keys,
        centre_x=mean_template.format("x"),
        centre_y=mean_template.format("y"),
    )
    correlations = aggregate_by(
        with_sql_columns(
            batch_moments.join(global_means, pair_keys),
            dx="mean_x - centre_x",
            dy="mean_y - centre_y",
        ),
        pair_keys,
        examples="sum(n)",
        r="try_divide(sum(xy + n * dx * dy), sqrt(sum(xx + n * dx * dx)) * sqrt(sum(yy + n * dy * dy)))",
    )
    pairs = create_small_dataframe(
        df.sparkSession, combinations(names, 2), "first_name string, second_name string"
    )
    return pairs.join(correlations, pair_keys, "left").selectExpr(
        *pair_keys,
        "coalesce(examples, 0) AS examples",
        "nvl2(r, least(greatest(r, -1D), 1D), NULL) AS correlation",
    )


def _compute_centred_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.vstack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        means = values[:, 0] + (values - values[:, :1]).mean(axis=1)
        centred = values - means[:, None]
        products = np.einsum("ik,jk->ij", centred, centred)
        x, y = np.triu_indices(len(means), 1)
        moments = [
            np.full(len(x), batch.num_rows),
            means[x],
            means[y],
            products[x, x],
            products[y, y],
            products[x, y],
        ]
        names = pa.array(batch.schema.names)
        fields = [field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]
        yield pa.record_batch([names.take(x), names.take(y), *moments], names=fields)


def _stack(columns: Sequence[str], template: str, aliases: str) -> str:
    """Build an unpivot expression with one row per column: its name, then ``template`` formatted with that name."""
    stack_args = ", ".join(f"'{name}', {template.format(name)}" for name in columns)
    return f"stack({len(columns)}, {stack_args}) AS ({aliases})"


def _with_feature_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an all-null row per feature, so that every feature is reported even if the input is empty."""
    placeholders = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], "feature string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)
