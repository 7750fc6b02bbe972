import pytest

from quotemill.functions.sql import create_small_dataframe
from quotemill.llm import queries
from quotemill.llm.decontamination import decontaminate, find_contamination
from tests.helpers import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    reference_contamination,
    reference_words,
    generate_prose,
)

FIRST = generate_prose(1, 30).split()
SECOND = generate_prose(2, 25).split()
BENCHMARK_ITEMS = [
    (2, " ".join(FIRST)),
    (10, " ".join(SECOND)),
    (10, " ".join(SECOND)),
    (11, " ".join(FIRST[5:20])),
    (3, "Who wrote Ulysses?"),
    (4, "same " * 40),
    (5, None),
    (6, "?!"),
    (None, "ünï CÖDÉ"),
    (None, "Ünï"),
]
TEXTS = [
    " ".join(FIRST[:9]),
    " ".join(FIRST[9:18]),
    " ".join(FIRST[3:13]),
    f"{generate_prose(3, 40)} {', '.join(FIRST).upper()} {' '.join(SECOND[:12])} {generate_prose(4, 5)} {' '.join(SECOND[:12])}",
    "so WHO-wrote (ulysses)",
    "who wrote",
    f"{generate_prose(5, 100_000)} {' '.join(SECOND[-10:])}",
    *EDGE_CASE_TEXTS,
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items, "item_id long, text string")


def longest_match(text):
    words, best = reference_words(text), (0, None)
    benchmark_ngrams = {
        ngram
        for _, item in BENCHMARK_ITEMS
        for n in range(1, 41)
        for ngram in corpus.sliding_windows(reference_words(item), n)
    }
    for start in range(len(words)):
        while (
            start + best[0] < len(words)
            and tuple(words[start : start + best[0] + 1]) in benchmark_ngrams
        ):
            best = (best[0] + 1, start)
    return best


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 200, "broadcast_bytes": 300}])
def test_contamination_and_longest_match_equal_reference(spark, limits):
    rows = find_contamination(
        make_documents(spark, TEXTS), make_benchmark(spark), **limits
    ).collect()
    actual = {
        row.doc_id: (
            row.n_words,
            row.n_hit,
            sorted({span.item_id for span in row.matches}),
        )
        for row in rows
    }
    assert actual == reference_contamination(dict(enumerate(TEXTS)), BENCHMARK_ITEMS)
    assert all(
        (row.longest_match, row.longest_match_start) == longest_match(TEXTS[row.doc_id])
        for row in rows
    )
    spans = next(row.matches for row in rows if row.doc_id == 3)
    assert spans == [(40, 70, "2"), (45, 60, "11"), (70, 82, "10"), (87, 99, "10")]


def test_very_long_matches_are_not_truncated(spark):
    words = generate_prose(6, 100_000).split()
    items = [
        (1, " ".join(words[:70_000])),
        (2, " ".join(words[70_000:])),
        (3, "same " * 50_000),
    ]
    texts = [
        " ".join(["before", *words]),
        " ".join([*words[:500], "cut", *words[500:2000]]),
        "same " * 60_000,
    ]
    contamination_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert collect_by_id(
        contamination_df, "n_hit", "longest_match", "longest_match_start"
    ) == {
        0: (100_000, 70_000, 1),
        1: (2000, 1500, 501),
        2: (60_000, 50_000, 0),
    }


def test_shared_passage_yields_one_span_per_document_item_pair(spark):
    benchmark_df = make_benchmark(
        spark,
        [
            (item_id, f"{generate_prose(7, 100)} item{item_id}")
            for item_id in range(150)
        ],
    )
    contamination_df = find_contamination(
        make_documents(spark, [f"see {generate_prose(7, 100)}"] * 200).coalesce(1),
        benchmark_df,
    )
    expected_spans = sorted((1, 101, str(item_id)) for item_id in range(150))
    assert collect_by_id(contamination_df, "matches") == dict.fromkeys(
        range(200), expected_spans
    )


def test_items_with_same_id_are_split_across_broadcasts(spark, monkeypatch):
    chunk_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda chunk: chunk_sizes.append(len(chunk[0])) or original_broadcast(chunk),
    )
    texts = [generate_prose(seed, 20) for seed in range(60)]
    benchmark_df = make_benchmark(spark, [(None, text) for text in texts])
    contamination_df = find_contamination(
        make_documents(spark, texts), benchmark_df, broadcast_bytes=3000
    )
    assert collect_by_id(contamination_df, "matches") == dict.fromkeys(
        range(60), [(0, 20, "")]
    )
    assert sum(chunk_sizes) == 60 and max(chunk_sizes) <= 30


def test_drops_only_contaminated_rows_without_shuffle(spark):
    docs_df = corpus.with_conflicting_columns(
        make_documents(
            spark, [TEXTS[0], TEXTS[0], TEXTS[2], None, TEXTS[4]], [1, 1, 1, None, None]
        )
    )
    clean_df = decontaminate(docs_df, make_benchmark(spark))
    assert clean_df.collect() == [docs_df.collect()[index] for index in (0, 1, 3)]
    plan = get_physical_plan(clean_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert decontaminate(docs_df, make_benchmark(spark, [])).count() == 5


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in corpus.stored(sample_dir, "documents")
    }
    items = [
        (row["item_id"], row["text"]) for row in corpus.stored(sample_dir, "benchmark")
    ]
    expected = {
        doc_id: (
            num_words,
            num_matched,
            len(item_ids),
            corpus.digest(",".join(item_ids)),
            num_matched > 0,
        )
        for doc_id, (num_words, num_matched, item_ids) in reference_contamination(
            texts, items
        ).items()
    }
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert (
        collect_by_id(
            result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
