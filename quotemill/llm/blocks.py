"""Partition a corpus into size-bounded blocks and look up corpus-wide key counts from each block."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import pack_binary, run_offsets, unpack_binary
from quotemill.workspace import get_task_count

BLOCK_BYTES = 6 << 20

Magnitudes = Callable[[np.ndarray], np.ndarray]


def deduplicate_documents(docs_df: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``. The text is shuffled only if there are duplicate IDs."""
    has_unique_ids = (
        docs_df.groupBy("doc_id")
        .agg(F.count("*").alias("uses"))
        .filter("uses > 1")
        .isEmpty()
    )
    return docs_df if has_unique_ids else docs_df.dropDuplicates(["doc_id", "text"])


class DocumentBlocks:
    """Deduplicated documents, hash-partitioned into blocks of approximately ``block_bytes``.

    Callbacks receive each block as a table of ``block``, ``doc_id``, ``row_key`` and ``text``. The row key
    hashes the ID and text together, so neither duplicate texts nor null IDs cause skew. All passes
    within a query reuse a single shuffle of the text.
    """

    def __init__(self, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES):
        docs_df = deduplicate_documents(
            docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        )
        total_bytes = (
            docs_df.selectExpr("sum(coalesce(octet_length(text), 0) + 32L)").first()[0]
            or 0
        )
        self.count = max(
            ceil(total_bytes / block_bytes), get_task_count(docs_df.sparkSession)
        )
        keyed_df = docs_df.withColumn("row_key", F.xxhash64("doc_id", "text"))
        self._blocks = keyed_df.withColumn(
            "block", F.pmod("row_key", F.lit(self.count))
        ).groupBy("block")

    def meet(
        self, df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the documents with ``df`` on the ``block`` column and apply ``func`` to each cogroup."""
        return self._blocks.cogroup(df.groupBy("block")).applyInArrow(func, schema)

    def with_key_counts(
        self,
        key_func: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, Magnitudes], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``key_func(block)`` across the corpus, then apply ``func`` to each block.

        ``func`` also receives a lookup from those same keys to ``ceil(log2(count))``. Keys are counted
        in hash buckets with a collision rate of about 0.1%, so a count may be overestimated (consistently
        across blocks) but never underestimated: 0 guarantees that a key occurs once. Each block sends
        six bytes per distinct bucket and receives one byte back.
        """
        num_partitions = self.count

        def count_block_keys(block: pa.Table) -> pa.Table:
            buckets, counts = np.unique(
                _to_partitioned_keys(key_func(block), num_partitions),
                return_counts=True,
            )
            offsets = run_offsets(buckets >> 32)
            return pa.table(
                {
                    "share": buckets[offsets[:-1]] >> 32,
                    "block": pa.repeat(block["block"][0], len(offsets) - 1),
                    "cells": pack_binary(buckets.astype(np.uint32), offsets),
                    "counts": pack_binary(
                        np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
                    ),
                }
            )

        def apply_with_counts(block: pa.Table, global_counts: pa.Table) -> pa.Table:
            magnitudes, _ = unpack_binary(global_counts.sort_by("share")["magnitudes"])
            return func(
                block,
                lambda keys: magnitudes[
                    np.unique(
                        _to_partitioned_keys(keys, num_partitions), return_inverse=True
                    )[1]
                ],
            )

        partial_counts_df = self._blocks.applyInArrow(
            count_block_keys, "share long, block long, cells binary, counts binary"
        )
        global_counts_df = partial_counts_df.groupBy("share").applyInArrow(
            _lookup_magnitudes, "share long, block long, magnitudes binary"
        )
        return self.meet(global_counts_df, apply_with_counts, schema)


def _to_partitioned_keys(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Replace each key's high 32 bits with its partition ID, keeping the low 32 bits."""
    shift = np.uint64(32)
    return (
        (keys >> shift) * np.uint64(num_partitions) >> shift << shift
        | keys & np.uint64(0xFFFFFFFF)
    ).view(np.int64)


def _lookup_magnitudes(asked: pa.Table) -> pa.Table:
    buckets, offsets = unpack_binary(asked["cells"], np.uint32)
    _, bucket_indices = np.unique(buckets, return_inverse=True)
    totals = np.bincount(bucket_indices, unpack_binary(asked["counts"], np.uint16)[0])
    magnitudes = np.ceil(np.log2(totals)).astype(np.uint8)
    return asked.select(["share", "block"]).append_column(
        "magnitudes", pack_binary(magnitudes[bucket_indices], offsets)
    )
