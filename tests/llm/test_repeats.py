import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.repeats import remove_duplicate_substrings
from quotemill.llm.suffix_sort import (
    DIFFERENCE_COVER,
    PERIOD,
    BlockwiseSorter,
    build_suffix_array,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_text,
    reference_repeats,
    generate_prose,
)

REPEATED_CHUNKS = st.tuples(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=5),
    st.integers(1, 90),
)
REPETITIVE_BYTES = st.lists(REPEATED_CHUNKS, max_size=5).map(
    lambda chunks: b"".join(bytes(chunk) * n for chunk, n in chunks)
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES, st.sampled_from([3, 50, 10_000]))
@example(bytes(186) + b"\x01" * 5, 3)
def test_both_suffix_sorts_match_naive_sort(text, suffixes_per_bucket):
    text *= 2
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    buckets = BlockwiseSorter(data, suffixes_per_bucket).sorted_buckets(
        np.arange(len(text))
    )
    assert [start for bucket in buckets for start in bucket] == expected
    assert build_suffix_array(data.astype(np.int64) + 1).tolist() == expected


@pytest.mark.parametrize(
    ("length", "hot_anchor"), [(100, 1 << 15), (100, 2), (13, 4), (1, 100), (300, 100)]
)
def test_substring_deduplication_matches_reference(spark, length, hot_anchor):
    rng = random.Random(1)
    passage = generate_prose(0, 70)
    texts = [
        *(
            f"{generate_prose(seed, 20)} {passage[seed:]} {generate_prose(-seed, 9)}"
            for seed in range(1, 25)
        ),
        *(mutate_text(generate_prose(50, 300), seed, 4) for seed in range(6)),
        *(generate_prose(60, 90)[:size] for size in (99, 100, 101, 99, 100)),
        *("".join(rng.choices("ab", k=400)) for _ in range(3)),
        *(
            "z" * 100,
            "y" * 101,
            "xw" * 51,
            "é" * 80 + "è",
            generate_prose(70, 25) * 3,
            generate_prose(80, 9000) * 2,
        ),
        *(
            generate_prose(90, 60)[:60],
            generate_prose(90, 60)[60:120],
            generate_prose(90, 60),
        ),
        *EDGE_CASE_TEXTS,
    ]
    texts_by_id = dict(zip([None, *rng.sample(range(-50, 50), len(texts) - 1)], texts))
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, texts_by_id.values(), texts_by_id)
    )
    actual = collect_by_id(
        remove_duplicate_substrings(docs_df, length, 40_000, hot_anchor),
        "removed",
        "kept_bytes",
    )
    assert actual == reference_repeats(texts_by_id, length)


def test_deduplicates_identical_rows_and_passages_with_same_id(spark):
    passage = generate_prose(0, 50)
    rows = remove_duplicate_substrings(
        make_documents(spark, [f"1{passage}", f"1{passage}", f"2{passage}"], [7, 7, 7])
    ).collect()
    assert sorted(len(row.text) for row in rows) == [1, len(passage) + 1]


def test_split_multibyte_character_becomes_replacement_character(spark):
    passage = generate_prose(0, 50)
    assert (
        collect_by_id(
            remove_duplicate_substrings(
                make_documents(spark, [passage + "é", passage + "è!"])
            ),
            "text",
        )[1]
        == "�!"
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in corpus.stored(sample_dir, "documents")
    }
    expected = {}
    for doc_id, (spans, kept_bytes) in reference_repeats(texts).items():
        num_removed = sum(end - start for start, end in spans)
        expected[doc_id] = (
            len(kept_bytes) + num_removed,
            num_removed,
            len(spans),
            corpus.digest(kept_bytes),
        )
    result_df = queries.repeated_passages(spark, sample_dir)
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
