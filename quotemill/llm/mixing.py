"""Weighted source mixing that preserves the target proportions in every prefix of the output.

Each source is shuffled and split into blocks, with release times and deadlines derived from its weight.
Earliest-deadline-first scheduling then interleaves them with less than one block of deviation; see ``pfair``.
Tasks compute the schedule in chunks of slots, and documents are joined to it by block.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.sql import create_small_dataframe
from quotemill.llm.frames import (
    long_array_literal,
    settle,
    unnest_columns,
    with_rank,
    with_rank_by_table,
    nest_columns,
)
from quotemill.llm.pfair import PfairScheduler, Turn
from quotemill.workspace import get_task_count

SLOTS_PER_CHUNK = 1 << 17

Weights = Mapping[str | None, float] | DataFrame


class _SourceQueues(NamedTuple):
    """Rows with ``lane``, ``size``, ``weight`` and ``rank`` columns, plus the inputs to ``build_block_schedule``."""

    rows: DataFrame
    order: PfairScheduler
    supply: list[int]


def balanced_weights(docs: DataFrame, budget: float = 0.8) -> DataFrame:
    """Compute the most uniform weights that use a ``budget`` fraction of the documents without repetition.

    Small sources are used in full, and the rest get equal quotas (UniMax; Chung et al., 2023).
    Returns one row per ``source``, including null, with its ``size`` and document ``quota``.
    Only a histogram of source sizes is collected, which has fewer than sqrt(2n) rows for n documents.
    """
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.count("*").alias("size")
    )
    sizes = settle(sizes, "sources")
    histogram = sorted(sizes.groupBy("size").count().collect())
    remaining_budget = Fraction(str(budget)) * sum(
        size * count for size, count in histogram
    )
    remaining_sources = sum(count for _, count in histogram)
    quota_cap = 0
    for size, count in histogram:
        quota_cap = min(size, remaining_budget / remaining_sources)
        remaining_budget = remaining_budget - quota_cap * count
        remaining_sources = remaining_sources - count
    return sizes.withColumn("quota", F.least("size", F.lit(ceil(quota_cap))))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_documents: int = 4,
    epochs: int = 1,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign each document a position in the mix, which ends when any source runs out after ``epochs`` passes.

    ``weights`` are relative and apply to document counts. The ``None`` key covers the null source and all
    unlisted sources together; without it they have weight 0. Weights are never rounded, however small or precise.

    To scale to any number of sources, pass a DataFrame of ``source`` and ``quota``, as from ``balanced_weights``.
    A source's weight is then the number of blocks its quota needs. Partial blocks count too, so all quotas
    are met by the same slot. In this form null is an ordinary source, and a source with no row has weight 0.

    Adds the source's normalized ``weight``, ``epoch``, ``block``, the block's ``release``, ``deadline`` and
    ``slot``, and ``position``, the sort key of the mix. Only a source's last block can be partial and leave
    a gap in the positions. A document gets one row per use. An unused document gets a single row
    with the last four columns null.

    Documents are shuffled by a hash of ``seed`` and the ``identity`` columns, which may be null. Duplicate rows
    are separate documents, and empty input gives empty output. Deadline ties are broken by source name or,
    with DataFrame weights, by descending weight and then a hash of the name.
    """
    if block_documents < 1 or epochs < 1:
        raise ValueError("A block needs a document, and a mix an epoch.")
    rows = nest_columns(
        docs,
        source=F.col("source").cast("string"),
        draw=F.xxhash64(F.lit(seed), *identity),
    )
    build_queues = (
        _build_queues_by_join if isinstance(weights, DataFrame) else _build_named_queues
    )
    queues = build_queues(rows, weights, block_documents, epochs)
    schedule_df = build_block_schedule(docs.sparkSession, queues.order, queues.supply)

    positioned_df = (
        queues.rows.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
        )
        .withColumn("number", F.expr("epoch * size + rank"))
        .withColumn("block", F.expr(f"number div {block_documents}"))
        .join(schedule_df, ["lane", "block"], "left")
        .withColumn(
            "position", F.expr(f"slot * {block_documents} + number % {block_documents}")
        )
        .filter("slot IS NOT NULL OR epoch = 0")
    )
    return unnest_columns(
        positioned_df,
        "weight",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
    )


def mixed_corpus(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the rows selected by ``mix_sources``, unchanged and sorted by mix position."""
    nested_df = docs.select(F.struct("*").alias("document"), "source")
    identity = [
        f"document.{name}" for name in options.pop("identity", ("doc_id", "text"))
    ]
    mixed_df = mix_sources(nested_df, weights, identity=identity, **options)
    return (
        mixed_df.filter("position IS NOT NULL").orderBy("position").select("document.*")
    )


def build_block_schedule(
    spark: SparkSession,
    scheduler: PfairScheduler,
    block_limits: Sequence[int],
    chunk_size: int = SLOTS_PER_CHUNK,
) -> DataFrame:
    """Return one ``Turn`` row per slot, stopping before any band would exceed its entry in ``block_limits``.

    Each task processes ``chunk_size`` slots at a time; the chunk size does not affect the result.
    """
    first_missing = {
        band: scheduler.next_up(band, block_limits[band]) for band in scheduler.parts
    }
    horizon = min(
        scheduler.deadline(band, block) for band, (_, block) in first_missing.items()
    )

    def schedule_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                columns = zip(*scheduler.turns(start, min(start + chunk_size, horizon)))
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in columns], Turn._fields
                )

    chunk_starts_df = spark.range(
        0, horizon, chunk_size, min(ceil(horizon / chunk_size), get_task_count(spark))
    )
    schedule_df = settle(
        chunk_starts_df.mapInArrow(
            schedule_chunks, ", ".join(f"{name} long" for name in Turn._fields)
        ),
        "turns",
    )
    first_missing_df = create_small_dataframe(
        spark, list(first_missing.values()), "lane long, block long"
    )
    unfilled_slots_df = schedule_df.join(
        F.broadcast(first_missing_df), ["lane", "block"]
    )
    return schedule_df.filter(
        F.col("slot") < unfilled_slots_df.agg(F.min("slot")).first()[0]
    )


def _build_named_queues(
    rows: DataFrame,
    weights: Mapping[str | None, float],
    block_documents: int,
    epochs: int,
) -> _SourceQueues:
    """Assign one lane to each named source, reserving lane 0 for null and unlisted sources."""
    names = sorted(name for name in weights if name is not None)
    scheduler = PfairScheduler([weights.get(name, 0) for name in (None, *names)])
    lanes = range(len(names) + 1)
    source_index = F.array_position(F.lit(names).cast("array<string>"), F.col("source"))
    rows = rows.withColumn("lane", F.coalesce(source_index, F.lit(0)).cast("int"))
    counts_by_lane = dict(rows.groupBy("lane").count().collect())
    sizes = [counts_by_lane.get(lane, 0) for lane in lanes]
    shares = F.lit([scheduler.share(lane) for lane in lanes])
    ranked_df = with_rank(rows, "lane", sizes, "draw")
    ranked_df = ranked_df.withColumns(
        {
            "size": long_array_literal(sizes)[F.col("lane")],
            "weight": shares[F.col("lane")],
        }
    )
    return _SourceQueues(
        ranked_df, scheduler, [ceil(size * epochs / block_documents) for size in sizes]
    )


def _build_queues_by_join(
    rows: DataFrame, quotas: DataFrame, block_documents: int, epochs: int
) -> _SourceQueues:
    """Assign one lane per source, grouped into equal-weight bands. Only one row per band is collected."""
    # Build a null-safe join key. The prefix distinguishes an empty source name from null.
    join_key = F.expr("coalesce(concat('=', source), '')")
    rows = rows.withColumn("source", join_key)
    quotas = quotas.groupBy(join_key.alias("source")).agg(F.sum("quota").alias("quota"))
    sources = (
        rows.groupBy("source")
        .agg(F.count("*").alias("size"))
        .join(quotas, "source", "full")
        .fillna(0)
    )
    sources = settle(
        sources.withColumn(
            "blocks", F.ceil(F.col("quota") / block_documents).cast("long")
        ),
        "quotas",
    )
    agg_exprs = (
        F.count("*").alias("width"),
        F.sum("size").alias("size"),
        F.min("quota").alias("quota"),
    )
    bands = sorted(sources.groupBy("blocks").agg(*agg_exprs).collect(), reverse=True)
    if any(band.quota < 0 for band in bands):
        raise ValueError("Quotas can't be negative.")
    weights = [band.blocks for band in bands] or [1]
    scheduler = PfairScheduler(weights, [band.width for band in bands])

    band_rows = list(
        zip(weights, range(len(weights)), scheduler.widths, scheduler.first_lanes)
    )
    bands_df = create_small_dataframe(
        rows.sparkSession,
        band_rows,
        "blocks long, band int, width long, first_lane long",
    )
    source_bands_df = sources.join(F.broadcast(bands_df), "blocks").withColumn(
        "draw", F.xxhash64("source")
    )
    lanes_df = with_rank(source_bands_df, "band", scheduler.widths, "draw").selectExpr(
        "source",
        "size",
        "band",
        "first_lane + rank AS lane",
        f"blocks / {scheduler.period} AS weight",
        f"ceil(size * {epochs} / {block_documents}) * width + rank AS supply",
    )
    lanes_df = settle(lanes_df, "lanes")
    block_limits = dict(lanes_df.groupBy("band").min("supply").collect())
    ranked_df = with_rank_by_table(
        rows,
        "source",
        lanes_df.drop("band", "supply"),
        sum(band.size for band in bands),
        "draw",
    )
    return _SourceQueues(
        ranked_df,
        scheduler,
        [block_limits.get(band, 0) for band in range(len(weights))],
    )
