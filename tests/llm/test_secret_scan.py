"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import random
import re

import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    randomness_p_value,
    runs_p_value,
    serial_correlation_p_value,
    uniformity_p_value,
)
from quotemill.llm.secret_scan import RANDOM_KIND, find_secrets, redact
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents, generate_prose

NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "internationalizations",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/defaults",
    "a_rather_long_snake_case_name_2",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "-" * 40,
    "31415926535897932384626433",
]


def generate_token(encoding, length, seed):
    return "".join(random.Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


def reference_spans(text, group=1):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    )
    candidates = [
        (kind, match, min_length)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span(group))
        for kind, match, min_length in candidates
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_p_values_and_inferred_encodings_match_known_values():
    assert uniformity_p_value([0] * 60 + [1] * 40, [0.5, 0.5]) == pytest.approx(
        0.0455, abs=0.003
    )
    assert runs_p_value([0] * 5 + [1] * 5) == pytest.approx(0.00729, abs=1e-5)
    assert serial_correlation_p_value([0, 1] * 8) == pytest.approx(0.000465, abs=1e-6)
    assert [
        infer_encoding(text) for text in ("0f", "A7Z", "aZ", "a+Z", "a_Z", "+_", "12")
    ] == [
        *("hex", "base32", "base62", "base64", "base64url"),
        *(None, None),
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [20, 64])
def test_random_tokens_are_rarely_rejected(encoding, length):
    p_values = [
        randomness_p_value(generate_token(encoding, length, seed), encoding)
        for seed in range(1000)
    ]
    assert (
        sum(p < 0.01 for p in p_values) < 35
        and 350 < sum(p < 0.5 for p in p_values) < 650
    )


def test_detects_random_tokens_without_false_positives(spark):
    secrets = [
        generate_token(encoding, 24 + 3 * seed, seed)
        for encoding in ENCODINGS
        for seed in range(25)
    ]
    texts = [
        f"😀 {token}, {generate_prose(0, 5)}" for token in secrets + NON_SECRETS * 50
    ]
    spans_by_id = collect_by_id(find_secrets(make_documents(spark, texts)), "spans")
    random_spans = [
        [(span.start, span.end) for span in spans_by_id[n] if span.kind == RANDOM_KIND]
        for n in range(len(texts))
    ]
    assert sum(
        random_spans[n] == [(2, 2 + len(secret))] for n, secret in enumerate(secrets)
    ) >= 0.97 * len(secrets)
    assert not any(random_spans[len(secrets) :])


def test_detects_key_embedded_in_token_with_no_matching_encoding(spark):
    # The keys and URLs are fake.
    key = generate_token("base62", 40, 1)
    cases = [
        ("😀 host.example/api-v1/", key, ""),
        ("host.example/api_v1/", f"{key[:14]}-{key[14:28]}_{key[28:]}", "/items"),
        ("blob_id-", f"{key[:14]}+{key[14:28]}/{key[28:]}==", " and more"),
        ("find+", f"{key[:14]}-{key[14:28]}_{key[28:]}", "+now"),
    ]
    non_secret = "usr/local/share/applications/a_rather_long_snake_case_name_2"
    spans_by_id = collect_by_id(
        find_secrets(make_documents(spark, [*map("".join, cases), non_secret])), "spans"
    )
    for n, (prefix, secret, _) in enumerate(cases):
        assert [span[:3] for span in spans_by_id[n]].count(
            (RANDOM_KIND, len(prefix), len(prefix + secret))
        ) == 1
    assert spans_by_id[len(cases)] == []


def test_pattern_matches_are_always_reported_and_can_be_redacted(spark):
    texts = [
        f"é😀 token = \"{'ab' * 12}\" and PassWord:'hunter22', apikey=short",
        f"secret=token=abc AKIA{'A' * 16} AKIA{'B' * 15} {'0' * 23} toKen=abcdefg",
        "token=token: abcdefg api_key\t=abcdefg",
        f"{generate_prose(1, 100_000)} passwd=at.the.end",
        *corpus.EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents(spark, texts)
    secrets_df = find_secrets(corpus.with_conflicting_columns(docs_df))
    assert {
        n: [span[:3] for span in spans]
        for n, spans in collect_by_id(secrets_df, "spans").items()
    } == {n: reference_spans(text) for n, text in enumerate(texts)}
    redacted_texts = collect_by_id(
        docs_df.join(secrets_df, "doc_id").withColumn(
            "text", redact(F.col("text"), F.col("spans"))
        ),
        "text",
    )
    assert (
        redacted_texts[0]
        == "é😀 token = \"[SECRET]\" and PassWord:'[SECRET]', apikey=short"
    )
    assert [redacted_texts[n] for n in range(4, len(texts))] == corpus.EDGE_CASE_TEXTS


def test_redacts_long_text_with_many_secrets_in_one_pass(spark):
    docs_df = make_documents(spark, [f"é token={'ab' * 12}. " * 30_000])
    redacted_df = docs_df.join(find_secrets(docs_df), "doc_id").select(
        redact(F.col("text"), F.col("spans"), "*")
    )
    assert redacted_df.first()[0] == "é token=* " * 30_000


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    actual = collect_by_id(
        queries.secret_spans(spark, sample_dir),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    for row in corpus.stored(sample_dir, "documents"):
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(row["text"], group=0)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        *base_values, serialized_spans = actual[row["doc_id"]]
        assert base_values == [*counts, corpus.digest(",".join(expected_spans))]
        assert [
            span
            for span in serialized_spans.split(",")
            if span and not span.startswith(RANDOM_KIND)
        ] == expected_spans
        assert expected_spans or not serialized_spans


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    texts = [f'😀 token = "{"0" * 24}"', f"{'0' * 24}apikey=abcdef", None]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = ["assign:2:35,hex:11:35", "hex:0:25,assign:24:37", ""]
    actual = collect_by_id(queries.secret_spans(spark, str(tmp_path)), "base_sha256")
    assert actual == {n: corpus.digest(spans) for n, spans in enumerate(expected)}
