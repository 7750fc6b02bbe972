"""Credential detection using regex patterns and statistical randomness tests.

Every long token is tested against the null hypothesis that it is random. The Benjamini-Hochberg procedure
then rejects non-random tokens while bounding the expected share of real secrets among those rejected.
It is stratified by encoding and length band, because the power of the tests grows with token length.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.frames import settle
from quotemill.llm.randomness import infer_encoding, randomness_p_value
from quotemill.llm.words import make_text_udf

# Secret kind -> (regex whose capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
MIN_TOKEN_LENGTH = 20

_TOKEN = rf"([A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}})={{0,2}}"
_TOKEN_PART_PATTERNS = [
    re.compile(rf"([^{separators}=]{{{MIN_TOKEN_LENGTH},}})={{0,2}}")
    for separators in ("/", "+/", "-_")
]
_STEPS_PER_HALVING = 8
_SPANS_SCHEMA = """found array<struct<
    kind: string, start: long, end: long, encoding: string, band: int, p_value: double, match_start: long>>"""


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of detected secrets, ordered by start and kind.

    Each span has a ``kind`` and the secret's ``start`` and ``end`` offsets in code points. ``match_start``
    is the start of the full match, which for an assignment includes the keyword.

    Matches of ``PATTERNS`` are always kept. Spans of kind ``random`` also have an inferred ``encoding`` and a
    ``p_value``. ``false_discovery_rate`` applies to tokens of 32 to 63 characters. It doubles for shorter
    tokens, which are harder to distinguish from random, and halves with each longer band.

    A token that matches no encoding, such as a path with a hyphen, is tested in parts: split on ``/``, on ``+``
    and ``/``, and on ``-`` and ``_``. Spans from different splits can overlap.

    Null text has no spans, duplicate rows are each scanned and counted, and empty input returns no rows.
    """
    scan_result = make_text_udf(_scan_texts, _SPANS_SCHEMA)(
        F.col("text").cast("string")
    )
    scanned = settle(
        docs.select("doc_id", scan_result["found"].alias("found")), "tokens"
    )
    cutoffs = _compute_fdr_cutoffs(scanned, false_discovery_rate)

    def should_keep(span: Column) -> Column:
        return (span["kind"] != RANDOM_KIND) | F.coalesce(
            _p_value_bucket(span["p_value"]) < cutoffs[_stratum_key(span)], F.lit(True)
        )

    spans = F.transform(
        F.filter("found", should_keep), lambda span: span.dropFields("band")
    )
    return scanned.select("doc_id", spans.alias("spans"))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Mask the ``spans`` that ``find_secrets`` returned for ``text``. Overlapping spans share one mask.

    Null text stays null, and null spans mask nothing.
    """

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> dict:
        return {
            "text": [
                row and _mask_spans(row, row_spans or (), mask)
                for row, row_spans in zip(texts.tolist(), span_lists.tolist())
            ]
        }

    return make_text_udf(redact_batch, "text string")(F.make_valid_utf8(text), spans)[
        "text"
    ]


def _mask_spans(text: str, spans: Iterable[dict], mask: str) -> str:
    unmasked_parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            unmasked_parts.append(text[end : span["start"]])
        end = max(end, span["end"])
    return mask.join([*unmasked_parts, text[end:]])


def _compute_fdr_cutoffs(scanned: DataFrame, fdr: float) -> Column:
    """Return a map from each stratum to the lowest p-value bucket index at which tokens are rejected.

    Counting by bucket avoids sorting all p-values. One row per encoding and band is collected to the driver.
    """
    token = F.col("token")
    tokens = scanned.select(F.explode("found").alias("token")).filter(
        token["kind"] == RANDOM_KIND
    )
    keys = (
        _stratum_key(token).alias("stratum"),
        token["band"].alias("band"),
        _p_value_bucket(token["p_value"]).alias("step"),
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_share = F.sum("count").over(
        stratum_window.orderBy(F.desc("step"))
    ) / F.sum("count").over(stratum_window)
    histogram = (
        tokens.groupBy(*keys)
        .count()
        .withColumn("limit", cumulative_share * fdr * F.pow(2, 6 - F.col("band")))
    )
    rejected = histogram.filter(
        F.pow(0.5, F.col("step") / _STEPS_PER_HALVING) <= F.col("limit")
    )
    cutoffs = rejected.groupBy("stratum").agg(F.min("step")).collect()
    return F.create_map(*(F.lit(value) for row in cutoffs for value in row)).cast(
        "map<string, bigint>"
    )


def _stratum_key(span: Column) -> Column:
    return F.concat_ws("/", span["encoding"], span["band"])


def _p_value_bucket(p_value: Column) -> Column:
    return F.floor(-F.log2(p_value) * _STEPS_PER_HALVING)


def _scan_texts(texts: pa.Array) -> dict:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, match in _find_matches(texts, pattern):
            if len(match[1]) >= min_length:
                spans_by_row[row].append(_match_to_span(kind, match))
    for row, match in _find_candidate_tokens(texts):
        if encoding := infer_encoding(token := match[1]):
            stats = {
                "encoding": encoding,
                "band": len(token).bit_length(),
                "p_value": randomness_p_value(token, encoding),
            }
            spans_by_row[row].append(_match_to_span(RANDOM_KIND, match) | stats)
    return {
        "found": [
            sorted(spans, key=lambda span: span["start"]) for spans in spans_by_row
        ]
    }


def _match_to_span(kind: str, match: re.Match) -> dict:
    return {
        "kind": kind,
        "start": match.start(1),
        "end": match.end(),
        "match_start": match.start(),
    }


def _find_candidate_tokens(texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for each long token, or for its distinct long parts if it matches no encoding."""
    for row, match in _find_matches(texts, _TOKEN):
        if infer_encoding(match[1]):
            yield row, match
        else:
            parts = {
                part.span(): part
                for pattern in _TOKEN_PART_PATTERNS
                for part in pattern.finditer(match.string, *match.span())
            }
            yield from ((row, parts[span]) for span in sorted(parts))


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs. Few texts match, so Arrow's regex engine prefilters them."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts.cast(pa.binary()), pattern)
    ).to_pylist():
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        yield from ((row, match) for match in re.finditer(pattern, text, re.ASCII))
