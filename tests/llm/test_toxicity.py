"""Tests for toxicity scoring. The abusive texts and the words "zorblat" and "quiffnak" are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from quotemill.functions.sql import create_small_dataframe
from quotemill.llm import queries
from quotemill.llm.toxicity import ToxicityModel, ToxicitySettings, fit_toxicity
from quotemill.llm.toxicity_features import FEATURES, Lexicon, feature_matrix
from tests.helpers import with_read_counter
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents, generate_prose


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array([b"zorblat"]), np.array([[0.25, 0.75]]))
    texts = pa.array(["YOU are an id1ot!!! Sooo zorblat", "zorblat", "you", None])
    matrix = feature_matrix(texts, lexicon, np.array([0, 1, 1, 1]))
    first, second, third, _ = (dict(zip(FEATURES, row)) for row in matrix)
    assert {name: value for name, value in first.items() if value} == pytest.approx(
        {
            **{
                "insults_count": 1,
                "insults_density": 1 / 6,
                "second_person_density": 1 / 6,
            },
            **{"learnt_count": 0.25, "learnt_density": 0.25 / 6, "learnt_peak": 0.25},
            **{
                "addressed_abuse": 1,
                "address_closeness": 1 / 3,
                "capitals": 4 / 32,
                "exclamations": 3 / 6,
            },
            **{
                "punctuation": 3 / 32,
                "obfuscation": 1 / 6,
                "stretched_letters": 1 / 6,
                "log_words": np.log(6),
            },
        }
    )
    assert (
        second["strong_count"],
        second["address_closeness"],
        third["address_closeness"],
    ) == (1, 0, 0)


def test_model_learns_new_toxic_terms_from_bounded_sample_and_round_trips(
    spark, tmp_path
):
    words = ["zorblat", "quiffnak", "idiot", "", "", "", "", ""]
    docs_df = make_documents(
        spark,
        [
            f"{generate_prose(n, 30)} {words[n % 8]} {generate_prose(-n, n % 50)}"
            for n in range(800)
        ],
    )
    train_labels = [(n, int(n % 8 < 3)) for n in range(600)]
    labels_df = create_small_dataframe(
        spark, [*train_labels, (None, 1), (3, None)], "doc_id long, toxic int"
    )
    model = fit_toxicity(
        corpus.with_conflicting_columns(docs_df),
        labels_df,
        ToxicitySettings(max_labels=400, trees=4),
    )
    scores = collect_by_id(model.score(docs_df), "score")
    assert all(
        (scores[n] > 0.9) if n % 8 < 3 else (scores[n] < 0.1) for n in range(600, 800)
    )

    model.save(spark, str(tmp_path / "model"))
    assert (
        collect_by_id(
            ToxicityModel.load(spark, str(tmp_path / "model")).score(docs_df), "score"
        )
        == scores
    )
    edge_case_scores = collect_by_id(
        model.score(
            make_documents(
                spark, [*corpus.EDGE_CASE_TEXTS, f"{generate_prose(1, 30)} z0rbl@t"]
            )
        ),
        "score",
    )
    assert edge_case_scores.pop(len(corpus.EDGE_CASE_TEXTS)) > 0.9 and all(
        0 <= score < 0.1 for score in edge_case_scores.values()
    )


def test_fit_scans_input_once_and_deduplicates_examples(spark):
    docs_df = make_documents(
        spark,
        [
            f"{generate_prose(n, 20)} {'zorblat' * (n < 10)} {'quiffnak' * (n == 0)}"
            for n in range(80)
        ],
    )
    duplicates_df = (
        docs_df.filter("doc_id = 0")
        .selectExpr("*", "explode(sequence(1, 40)) AS copy")
        .drop("copy")
    )
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 10)) for n in range(80)], "doc_id long, toxic int"
    )
    instrumented_df, rows_read = with_read_counter(docs_df.union(duplicates_df))
    lexicon_words = fit_toxicity(
        instrumented_df, labels_df, ToxicitySettings(trees=1)
    ).lexicon.words.to_pylist()
    assert b"zorblat" in lexicon_words and b"quiffnak" not in lexicon_words
    assert rows_read.value == 120


def test_query_predicts_held_out_labels(spark, sample_dir):
    predictions = collect_by_id(
        queries.toxicity_scores(spark, sample_dir), "held_out", "score", "predicted"
    )
    assert len(predictions) == len(corpus.stored(sample_dir, "documents"))
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    held_out_rows = [
        row
        for row in corpus.stored(sample_dir, "labels")
        if predictions[row["doc_id"]][0]
    ]
    non_toxic_preds, toxic_preds = (
        [
            predictions[row["doc_id"]][2]
            for row in held_out_rows
            if row["toxic"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(non_toxic_preds) < 0.03 and np.mean(toxic_preds) >= 0.5
