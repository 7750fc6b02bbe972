"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. Every stage preserves its input columns, and the last adds each
document's shard and slot. Nulls, ties, duplicate rows and empty tables are handled as documented by each
operator; an empty corpus produces an empty result.

``python corpus_pipeline.py TABLES SHARDS`` runs all stages and writes the shards to a new directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.decontamination import decontaminate
from quotemill.llm.frames import settle
from quotemill.llm.jaccard import drop_near_duplicates
from quotemill.llm.mixing import balanced_weights, mixed_corpus
from quotemill.llm.quality import filter_quality
from quotemill.llm.queries import read_table
from quotemill.llm.sharding import assign_shards, write_shards


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short, or fail the quality rules for their language and source."""
    return filter_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using balanced weights, downsampling overrepresented ones."""
    return mixed_corpus(docs, balanced_weights(docs))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one, preserving the mixing order."""
    return assign_shards(docs, keep_order=True)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the result")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    write_shards(run(spark, args.tables), args.shards)


if __name__ == "__main__":
    main()
