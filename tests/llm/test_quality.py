import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.functions.sql import create_small_dataframe
from quotemill.llm import quantile_sketch, queries
from quotemill.llm.quality import filter_quality, quality_report
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    reference_signals,
    generate_prose,
)

BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def generate_noisy_prose(seed, symbol_interval):
    """Generate prose with a noise symbol appended once every `symbol_interval` words."""
    return " ".join(
        word + "#" * (n % symbol_interval == 0)
        for n, word in enumerate(generate_prose(seed, 300).split())
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = [0.0] * 500 + np.random.default_rng(0).lognormal(0, 2, 4500).tolist()
    values_df = create_small_dataframe(
        spark,
        [("all", n % 7, x) for n, x in enumerate(values)],
        "key string, part int, x double",
    )
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(values_df, ["key", "part"], F.col("x")), ["key"]
    )
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketch.build_sketches(values_df, ["key"], F.col("x")).collect()
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    _, count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["key"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 5000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_applies_per_source_thresholds(spark):
    texts_by_source = {
        "news": [generate_noisy_prose(0, 7)]
        + [generate_prose(seed, 300) for seed in range(500)],
        "forum": [generate_noisy_prose(seed, 7 + seed % 5) for seed in range(60)],
        "spam": [generate_noisy_prose(seed, 1) for seed in range(60)],
        "tiny": [
            generate_noisy_prose(1, 7),
            generate_noisy_prose(2, 7),
            generate_prose(3, 300),
        ],
    }
    input_rows = [
        (text, "en", source)
        for source, texts in texts_by_source.items()
        for text in texts
    ]
    report_rows = quality_report(
        create_small_dataframe(
            spark, [(n, *row) for n, row in enumerate(input_rows)], corpus.SCHEMA
        )
    ).collect()
    rejected = {
        source: [row for row in report_rows if row.source == source and not row.kept]
        for source in texts_by_source
    }
    assert {source: len(rows) for source, rows in rejected.items()} == {
        "news": 1,
        "forum": 0,
        "spam": 60,
        "tiny": 2,
    }
    assert (rejected["news"][0].doc_id, rejected["news"][0].failed_rules) == (
        0,
        ["symbols"],
    )


def test_base_signals_for_edge_cases_and_threshold_boundaries(spark):
    distinct_words = [f"w{n}" for n in range(100)]
    texts = [
        *(" ".join(distinct_words[:size]) for size in (49, 50)),
        *(" ".join(distinct_words[:25] + distinct_words[:size]) for size in (75, 74)),
        "a b\n \na b\n \n\na b \na b\r\nA b\n<|>",
        "a a a a",
        generate_prose(1, 200_000),
        *corpus.EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        quality_report(make_documents(spark, texts, lang=None, source=None)),
        *BASE_SIGNAL_COLUMNS,
    )
    assert actual == {n: reference_signals(text) for n, text in enumerate(texts)}
    assert [actual[n][-1] for n in range(4)] == [True, False, False, True]


def test_filter_returns_passing_rows_unchanged(spark):
    texts = [
        generate_prose(1, 200),
        generate_prose(1, 200),
        generate_prose(2, 200),
        None,
    ]
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, texts, [1, 1, None, 1], None, None)
    )
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and sorted(
        filtered_df.collect(), key=str
    ) == sorted(docs_df.collect()[:3], key=str)


def test_query_matches_reference_signals_and_quality_labels(spark, sample_dir):
    actual = collect_by_id(
        queries.quality_verdicts(spark, sample_dir), *BASE_SIGNAL_COLUMNS, "kept"
    )
    for row in corpus.stored(sample_dir, "documents"):
        assert actual[row["doc_id"]][:-1] == reference_signals(row["text"])
    assert not any(failed and kept for *_, failed, kept in actual.values())
    base_passed_rows = [
        row
        for row in corpus.stored(sample_dir, "labels")
        if not actual[row["doc_id"]][-2]
    ]
    low_quality_kept, high_quality_kept = (
        [
            actual[row["doc_id"]][-1]
            for row in base_passed_rows
            if row["quality"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.99 and np.mean(low_quality_kept) < 0.1
