"""Tests for scoring with stored forests, compared against a reference tree traversal."""

from itertools import groupby
from math import sqrt
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from quotemill.forests.forecasts import multi_step_forecasts, with_prediction_spread
from quotemill.forests.importing import ImportedForest
from quotemill.forests.outside import predict_with
from quotemill.forests.registry import ModelRegistry
from quotemill.forests.scoring import MissingFeatureError
from quotemill.functions.sql import create_small_dataframe
from quotemill.queries import forecasts
from quotemill.queries.tables import Tables
from quotemill.schema import FEATURES, PREDICTION
from quotemill.sources.bar_csv import BarFiles
from quotemill.workspace import materialize, scratch_scope
from tests import odd_lake
from tests.helpers import assert_same_rows, get_physical_plan, run_reference_sql

NEWEST_TREES = [
    nodes for _, model_id, nodes in odd_lake.tables()["forest_trees"] if model_id == 3
]


def reference_prediction(row):
    def get_leaf_value(nodes, node):
        if "feature" not in node:
            return node["node_value"]
        return get_leaf_value(
            nodes,
            nodes[
                node[
                    (
                        "left_node"
                        if row[node["feature"]] <= node["threshold"]
                        else "right_node"
                    )
                ]
            ],
        )

    return sum(get_leaf_value(nodes, nodes[0]) for nodes in NEWEST_TREES) / len(
        NEWEST_TREES
    )


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return materialize(Tables(spark, odd_dir).complete_rows(), "rows")


def test_broadcast_forest_scores_without_shuffle(spark, odd_dir, rows):
    scored_df = ModelRegistry(spark, odd_dir).newest().predict(rows)
    assert all(
        row[PREDICTION] == pytest.approx(reference_prediction(row))
        for row in scored_df.collect()
    )
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "use",
    [
        lambda registry, df: registry.all().predict_with_each(df),
        lambda registry, df: registry.newest().with_contributions(df),
        lambda registry, df: with_prediction_spread(df, registry.newest()),
    ],
    ids=["predictions", "contributions", "spread"],
)
def test_sharded_forest_matches_broadcast_forest_without_shuffle(
    spark, odd_dir, rows, use
):
    sharded_df = use(ModelRegistry(spark, odd_dir, node_budget=100), rows)
    assert (
        "Exchange" not in get_physical_plan(sharded_df)
        and get_physical_plan(sharded_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(sharded_df, use(ModelRegistry(spark, odd_dir), rows))


def test_ten_shards_match_unsharded_predictions_across_many_batches(spark, sample_dir):
    features_df = materialize(
        Tables(spark, sample_dir).complete_rows(), "rows"
    ).coalesce(1)
    unsharded_scorer = ModelRegistry(spark, sample_dir).newest()
    with scratch_scope():
        sharded_df = (
            ModelRegistry(
                spark, sample_dir, node_budget=unsharded_scorer.models[0].nodes // 10
            )
            .newest()
            .predict(features_df)
        )
    assert "Exchange" not in get_physical_plan(sharded_df)
    assert sharded_df.toArrow() == unsharded_scorer.predict(features_df).toArrow()


def test_missing_feature_error_includes_feature_name(spark, odd_dir, rows):
    with pytest.raises(MissingFeatureError, match="volume"):
        ModelRegistry(spark, odd_dir).newest().predict(rows.drop("volume"))


def test_empty_registry_returns_no_predictions(spark, tmp_path, rows):
    assert ModelRegistry(spark, str(tmp_path)).newest().predict(rows).collect() == []


def test_scoring_accepts_any_model_with_predict_method(rows):
    linear_model = SimpleNamespace(predict=lambda pdf: pdf.to_numpy() @ [0.25, 0.75])
    scored_rows = predict_with(rows, linear_model, ["ma_7", "close_price"]).collect()
    assert all(
        row[PREDICTION] == pytest.approx(0.25 * row.ma_7 + 0.75 * row.close_price)
        for row in scored_rows
    )


@pytest.mark.parametrize(
    "threshold", [10.1, 10.5, float(np.nextafter(np.float32(10.5), np.float32(11)))]
)
def test_imported_forest_preserves_float32_comparisons(spark, tmp_path, threshold):
    # Stub the attributes of a fitted scikit-learn forest.
    arrays = {
        "feature": [1, -2, -2],
        "threshold": [threshold, -2, -2],
        "value": [[[2.0]], [[1.0]], [[3.0]]],
    }
    arrays |= {"children_left": [1, -1, -1], "children_right": [2, -1, -1]}
    arrays |= {"weighted_n_node_samples": [4.0, 2.0, 2.0], "impurity": [1.0, 0.0, 0.0]}
    tree = SimpleNamespace(
        tree_=SimpleNamespace(
            **{name: np.array(values) for name, values in arrays.items()}
        )
    )
    registry = ModelRegistry(spark, str(tmp_path))
    regressor = SimpleNamespace(
        estimators_=[tree], feature_names_in_=np.array(["RSI", "Close"])
    )
    registry.publish(ImportedForest(spark, regressor))

    closes = [threshold + step * 2**-22 for step in range(-8, 9)]
    features_df = create_small_dataframe(
        spark, [(close, 0.0) for close in closes], "close_price double, rsi double"
    )
    scored_df = registry.newest().predict(features_df)
    expected = [1 if float(np.float32(close)) <= threshold else 3 for close in closes]
    assert [row[PREDICTION] for row in sorted(scored_df.collect())] == expected


def test_multi_step_forecasts_match_full_recompute_at_each_step(
    spark, odd_dir, tmp_path
):
    lake = odd_lake.tables()
    expected = []
    last_dates = {}
    for step in range(1, 8):
        odd_lake.write(tmp_path, lake)
        table = run_reference_sql(str(tmp_path), "indicator_table").sort_by(
            [("ticker", "ascending"), ("bar_date", "descending")]
        )
        for ticker, (latest_row, *_) in groupby(
            table.to_pylist(), key=lambda row: row["ticker"]
        ):
            if all(latest_row[name] is not None for name in FEATURES):
                forecast = reference_prediction(latest_row)
                last_date = last_dates.setdefault(ticker, latest_row["bar_date"])
                expected.append(
                    {
                        "ticker": ticker,
                        "step": step,
                        "last_date": last_date,
                        "forecast": forecast,
                    }
                )
                future_date = latest_row["bar_date"].replace(year=2030 + step)
                lake["daily_bars"].append(
                    (
                        ticker,
                        future_date,
                        *[forecast] * 4,
                        latest_row["volume"],
                        0.0,
                        0.0,
                        None,
                    )
                )
    tables = Tables(spark, odd_dir)
    expected_table = pa.Table.from_pylist(expected)
    assert_same_rows(
        multi_step_forecasts(
            tables.read("daily_bars"), tables.models.newest(), steps=7
        ),
        expected_table,
    )
    assert_same_rows(
        forecasts.multi_day_forecast(spark, odd_dir),
        expected_table.filter(pc.field("step") <= 5),
    )


def test_permutation_importance_approximates_mean_over_all_permutations(spark, odd_dir):
    test_rows = [
        row
        for row in run_reference_sql(odd_dir, "training_set").to_pylist()
        if row["split"] == "test"
    ]
    importances = forecasts.permutation_importance(spark, odd_dir).toArrow()
    assert sorted(importances["feature"].to_pylist()) == sorted(FEATURES)
    for result in importances.to_pylist():
        feature = result["feature"]
        swaps = [{feature: other_row[feature]} for other_row in test_rows]
        errors = np.array(
            [
                [
                    abs(row["target"] - reference_prediction(row | swap))
                    for swap in swaps
                ]
                for row in test_rows
            ]
        )
        # Hoeffding's formula for the variance of a sum over a random permutation.
        interaction = (
            errors
            - errors.mean(axis=0)
            - errors.mean(axis=1, keepdims=True)
            + errors.mean()
        )
        stddev = sqrt((interaction**2).sum() / (len(test_rows) - 1)) / len(test_rows)
        assert (result["examples"], result["base_mae"]) == (
            len(test_rows),
            pytest.approx(errors.diagonal().mean()),
        )
        assert result["base_mae"] + result["mae_increase"] == pytest.approx(
            errors.mean(), abs=5 * stddev + 1e-9
        )
        assert feature != "open_price" or result["mae_increase"] == 0
    assert_same_rows(forecasts.permutation_importance(spark, odd_dir), importances)
