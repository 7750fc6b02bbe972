"""Queries that run each corpus operator with production settings on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.sql import string_array_literal
from quotemill.llm.decontamination import find_contamination
from quotemill.llm.html_extraction import extract_main_text
from quotemill.llm.jaccard import JaccardJoin
from quotemill.llm.licenses import MENTION_SCORE, find_licenses
from quotemill.llm.mixing import balanced_weights, mix_sources
from quotemill.llm.quality import quality_report
from quotemill.llm.repeats import remove_duplicate_substrings
from quotemill.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from quotemill.llm.sharding import assign_shards
from quotemill.llm.toxicity import fit_toxicity

_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a source-balanced mix, or null if the document is unused."""
    docs = read_table(spark, folder, "documents")
    keys_df = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"))
    return mix_sources(
        keys_df, balanced_weights(docs), identity=("doc_id", "text_key")
    ).drop("text_key")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    matches_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches_df.withColumn(
        "items", F.expr("sort_array(array_distinct(matches.item_id))")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
        "longest_match_start",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's full secret matches as ``kind:start:end``, with counts and a hash of the pattern matches."""
    format_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    rank_sql = (
        f"array_position({string_array_literal([*PATTERNS, RANDOM_KIND])}, span.kind)"
    )
    sorted_spans_sql = f"sort_array(transform(spans, span -> struct(span.match_start AS start, {rank_sql}, span.kind, span.end)))"
    secrets_df = find_secrets(read_table(spark, folder, "documents"))
    return secrets_df.withColumn("spans", F.expr(sorted_spans_sql)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"""sha2({format_spans_sql.format(f"filter(spans, span -> span.kind != '{RANDOM_KIND}')")}, 256) AS base_sha256""",
        f"{format_spans_sql.format('spans')} AS spans",
    )


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return JaccardJoin(read_table(spark, folder, "documents")).classes()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return each document's removal counts and a hash of the rest."""
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses each document mentions by name, and those whose notice or text it contains."""
    licenses_df = find_licenses(read_table(spark, folder, "documents"))
    return licenses_df.withColumn(
        "named", F.filter("matches", lambda match: match["score"] == MENTION_SCORE)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.start) AS first_word",
        "array_max(named.start) AS last_word",
        "array_join(sort_array(array_distinct(named.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "score",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document passes the quality rules for its language and source, and which rules it fails."""
    return quality_report(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, whose row counts differ by at most one."""
    manifest = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "xxhash64(text) AS text_key",
    )
    return assign_shards(manifest, key="text_key").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of 20% of the IDs from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(f"NOT {_HELD_OUT}")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"coalesce({_HELD_OUT}, false) AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )
