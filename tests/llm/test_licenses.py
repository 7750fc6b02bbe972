import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.licenses import (
    LicenseTemplate,
    find_licenses,
    load_standard_templates,
)
from quotemill.llm.token_automaton import TokenAutomaton
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents, generate_prose

# The copyright holder is fictional.
ISC_LICENSE = """/* Copyright (c) 2031 Example Widgets Ltd.
 *
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is
 * hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
 *
 * The software is provided "as is" and Example Widgets disclaims all warranties with regard to this software
 * including all implied warranties of merchantability and fitness. In no event shall the author be liable for
 * any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use,
 * data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in
 * connection with the use or performance of this software. */"""


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=14))
def test_automaton_matches_equivalent_regex(text):
    automaton = TokenAutomaton("[[c]] a [[b [[c]]]] <<any:2>> {{a|b c}} a")
    pattern = "c?a(bc?)?.{0,2}(a|bc)a"
    symbols = np.frombuffer(text.encode(), np.uint8)
    positions = np.arange(len(text))
    starts, ends = automaton.run(
        positions,
        symbols,
        len(text) - positions,
        {word: word[0] for word in automaton.words},
    )
    expected_spans = [
        (end, start)
        for start in positions[::-1]
        for end in positions + 1
        if re.fullmatch(pattern, text[start:end])
    ]
    assert dict(zip(ends, starts)) == dict(expected_spans)


@pytest.mark.parametrize(
    "markup", ["a [[b", "a }}", "{{a|b]]", "[[a]]", "<<name:3>> a", ""]
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_mandatory_wording_must_match_exactly(spark):
    texts = [
        f"{generate_prose(1, 100_000)} {ISC_LICENSE} {generate_prose(2, 9)}",
        ISC_LICENSE.replace("with or without fee", "without fee"),
        ISC_LICENSE.replace("the author", generate_prose(3, 13)),
        ISC_LICENSE[:300],
        ISC_LICENSE[300:],
        "We dislike the MIT license. Licensed under CC BY-NC-SA 4.0.",
        ISC_LICENSE.replace('"as is"', "“as is”"),
        *corpus.EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        find_licenses(corpus.with_conflicting_columns(make_documents(spark, texts))),
        "matches",
        "score",
    )
    assert actual.pop(0) == (
        [(100_000, 100_000 + len(corpus.reference_words(ISC_LICENSE)), "isc", 1)],
        1,
    )
    assert actual.pop(5) == ([(3, 5, "mit", 0.5), (5, 13, "cc-by-nc-sa", 1)], 1)
    assert actual.pop(6)[1] == 1
    assert all(result == ([], 0) for result in actual.values())


def render_first_variant(markup):
    while (simplified := re.sub(r"{{([^{}|]*)[^{}]*}}", r"\1", markup)) != markup:
        markup = simplified
    return re.sub(r"\|[^]]*", " ", re.sub("<<.*?>>", "someone", markup))


def test_each_template_matches_only_its_own_license(spark):
    templates = [
        template for template in load_standard_templates() if template.score == 1
    ]
    texts = [render_first_variant(markup) for _, markup, _ in templates]
    matches_by_id = collect_by_id(
        find_licenses(make_documents(spark, texts), templates), "matches"
    )
    assert [{match.label for match in matches_by_id[n]} for n in range(len(texts))] == [
        {label} for label, _, _ in templates
    ]


def test_partial_match_at_document_end_does_not_hide_match_in_next_document(spark):
    docs_df = make_documents(spark, ["by me", "all mine"]).coalesce(1)
    matches_by_id = collect_by_id(
        find_licenses(docs_df, [LicenseTemplate("own", "[[by <<who:2>>]] all mine")]),
        "matches",
    )
    assert matches_by_id == {0: [], 1: [(0, 2, "own", 1)]}


def test_query_finds_license_mentions_in_sample_data(spark, sample_dir):
    label_by_phrase = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    actual = collect_by_id(queries.license_labels(spark, sample_dir), *columns)
    for row in corpus.stored(sample_dir, "documents"):
        words = corpus.reference_words(row["text"])
        ngrams = (
            (start, ngram)
            for size in (2, 3)
            for start, ngram in enumerate(corpus.sliding_windows(words, size))
        )
        mentions = {
            start: label_by_phrase[ngram]
            for start, ngram in ngrams
            if ngram in label_by_phrase
        }
        *base_values, labels = actual[row["doc_id"]]
        position_bounds = [min(mentions, default=None), max(mentions, default=None)]
        assert base_values == [
            len(words),
            len(mentions),
            *position_bounds,
            ",".join(sorted(set(mentions.values()))),
        ]
        assert set(mentions.values()) <= set(labels.split(","))
        assert (
            "Licensed under the Apache License, Version 2.0." not in (row["text"] or "")
            or "apache-2.0" in labels
        )
