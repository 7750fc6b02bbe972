"""Template-based detection of license texts and notices."""

from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import run_start_mask, to_struct_lists
from quotemill.llm.token_automaton import TokenAutomaton
from quotemill.llm.words import NON_ALPHANUMERIC, split_words, make_text_udf


class LicenseTemplate(NamedTuple):
    """A pattern in ``token_automaton`` markup, with a confidence score that the license applies if it matches."""

    label: str
    markup: str
    score: float = 1.0


MENTION_SCORE = 0.5
MENTION_TEMPLATES = (
    LicenseTemplate("mit", "MIT License", MENTION_SCORE),
    LicenseTemplate("apache", "Apache License", MENTION_SCORE),
    LicenseTemplate("gpl", "General Public License", MENTION_SCORE),
)


def load_standard_templates() -> list[LicenseTemplate]:
    """Return ``MENTION_TEMPLATES`` plus the templates in ``license_templates/{label}.txt``, split on ``---`` lines."""
    template_dir = files(__package__) / "license_templates"
    return [*MENTION_TEMPLATES] + [
        LicenseTemplate(file.name.removesuffix(".txt"), markup)
        for file in sorted(template_dir.iterdir(), key=lambda file: file.name)
        for markup in file.read_text(encoding="utf-8").split("\n---\n")
    ]


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] | None = None
) -> DataFrame:
    """Match license templates against each document, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``matches`` and ``score`` (the highest match score, or 0) for each row.

    Each match has ``start`` and ``end`` word offsets and its template's ``label`` and ``score``. Only the longest
    match per template and start offset is kept, and every required word must match. Matches from different
    templates may overlap, and are sorted by start offset, then by template order.

    Null text has zero words, duplicate rows are reported separately, and empty input gives empty output.
    """
    templates = templates or load_standard_templates()
    automata = [TokenAutomaton(template.markup) for template in templates]
    vocab = {
        word: token_id
        for token_id, word in enumerate(
            set().union(*(automaton.words for automaton in automata))
        )
    }
    labels, _, scores = map(pa.array, zip(*templates))

    def match_batch(texts: pa.Array) -> dict:
        words = split_words(texts, NON_ALPHANUMERIC)
        token_ids = words.places_in(pa.array(list(vocab)))
        remaining = words.remaining()
        first_ids_by_template = [
            [vocab[word] for word in automaton.first_words] for automaton in automata
        ]
        candidates = np.flatnonzero(
            np.isin(token_ids, np.concatenate(first_ids_by_template))
        )
        raw_matches = []
        for template_id, (automaton, first_ids) in enumerate(
            zip(automata, first_ids_by_template)
        ):
            starts, ends = automaton.run(
                candidates[np.isin(token_ids[candidates], first_ids)],
                token_ids,
                remaining,
                vocab,
            )
            raw_matches.append(
                np.column_stack((starts, np.full(len(ends), template_id), ends))
            )
        starts, template_ids, ends = np.unique(np.concatenate(raw_matches), axis=0).T
        is_longest = np.roll(run_start_mask(starts) | run_start_mask(template_ids), -1)
        starts = starts[is_longest]
        template_ids = template_ids[is_longest]
        ends = ends[is_longest]
        offsets = np.searchsorted(starts, words.bounds)
        doc_starts = np.repeat(words.bounds[:-1], np.diff(offsets))
        spans = {"start": starts - doc_starts, "end": ends - doc_starts}
        matches = to_struct_lists(
            offsets,
            **spans,
            label=labels.take(template_ids),
            score=scores.take(template_ids)
        )
        return {"n_words": words.counts, "matches": matches}

    schema = "n_words long, matches array<struct<start: long, end: long, label: string, score: double>>"
    matches_df = docs.select(
        "doc_id",
        make_text_udf(match_batch, schema)(F.col("text").cast("string")).alias("found"),
    )
    return matches_df.selectExpr(
        "doc_id", "found.*", "coalesce(array_max(found.matches.score), 0D) AS score"
    )
