"""Small synthetic corpora and naive reference implementations to test the operators against."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.sql import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "Ünï cödé 😀 ǅ İ",
    "a\x00b\x1cc\r\nd\x0be",
    "same " * 3000,
]
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row rank count slice draw found point queue kept n_words signals fences document left_id uses a.b".split()


def make_documents(spark, texts, ids=None, lang="en", source="web") -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return create_small_dataframe(
        spark,
        [(doc_id, text, lang, source) for doc_id, text in zip(ids, texts, strict=True)],
        SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def stored(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic text in which about 40% of the words are English stop words."""
    rng = random.Random(seed)
    stop_words = "the of and to a in is that it for".split()
    random_words = (
        "".join(rng.choices("abdeiklmnoprstu", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )
    return (
        " ".join(
            rng.choice(stop_words) if rng.random() < 0.4 else word
            for word in random_words
        )
        + "."
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(sequence, length: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def shingle_set(text: str | None, shingle_size: int = 5) -> frozenset:
    words = split_on_whitespace(ascii_lower(text))
    return frozenset(
        sliding_windows(words, min(shingle_size, len(words))) if words else ()
    )


def reference_links(
    texts: dict, shingle_size: int = 5, threshold_percent: int = 75
) -> dict:
    shingles = {
        doc_id: shingle_set(text, shingle_size)
        for doc_id, text in sorted(texts.items())
    }
    edges = {}
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if min_size and 100 * min_size >= threshold_percent * max_size:
            intersection_size = len(shingles[left_id] & shingles[right_id])
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                edges[left_id, right_id] = (
                    intersection_size,
                    min_size + max_size - intersection_size,
                )
    return edges


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_clusters(
    texts: dict, shingle_size: int = 5, threshold_percent: int = 75
) -> dict:
    component_ids = reference_components(
        texts, reference_links(texts, shingle_size, threshold_percent)
    )
    return {
        doc_id: (len(shingle_set(text, shingle_size)), component_ids[doc_id])
        for doc_id, text in texts.items()
    }


def reference_contamination(
    texts: dict, items: list[tuple], ngram_size: int = 10
) -> dict:
    """Return each document's word count, contaminated word count and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := reference_words(text):
            for ngram in sliding_windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    results = {}
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in texts.items():
        words = reference_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (len(words), len(matched_positions), sorted(matched_item_ids))
    return results


def reference_repeats(texts: dict, min_length: int = 100) -> dict:
    """Return each document's removed spans and remaining bytes after substring deduplication."""
    seen, results = set(), {}
    for doc_id in sorted(texts, key=lambda doc_id: (doc_id is None, doc_id)):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[doc_id] = (
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return results


def reference_signals(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated_positions = {
        start + n
        for start, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )
