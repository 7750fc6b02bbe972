"""Sharding on a consistent-hash ring with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a ring of 64-bit hashes. A row is assigned to the first node clockwise
from its key hash whose shard has spare capacity. Rows between two adjacent nodes are interchangeable, so
routes are planned from one row count per hash range, and each row then looks up its shard by its rank in
that range. All row-level processing uses built-in Spark functions.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    long_array_literal,
    settle,
    unnest_columns,
    with_rank,
    with_rank_by_slices,
    nest_columns,
)

MAX_RING_NODES = 1 << 18

_ROUTES_SCHEMA = "array<struct<queue: int, first_rank: long, end_rank: long, shard: int, first_slot: long, hops: int>>"


def assign_shards(
    df: DataFrame,
    shards: int = 8,
    key: str = "text",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    id_col: str = "doc_id",
    keep_order: bool = False,
) -> DataFrame:
    """Add ``shard``, ``slot`` (a contiguous zero-based index in the shard) and ``hops`` (full nodes skipped).

    With zero ``slack``, shard row counts differ by at most one. Otherwise each shard holds up to
    ``1 + slack`` times the mean, and fewer rows overflow. Adding a shard moves few rows beyond those
    assigned to the new shard.

    Rows that share a ``key`` are assigned first, so they are co-located unless such rows alone exceed a
    shard's capacity; the load bound always takes precedence. Null is treated as a regular key, duplicate
    rows get separate slots, and empty input returns no rows. ``id_col`` breaks ties within a key.

    Slots are ordered by hash or, with ``keep_order``, by storage order: file name, then row index.
    This preserves the interleaving of a dataset mix within each shard.
    """
    if (
        shards < 1
        or virtual_nodes < 1
        or shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_NODES} nodes, and the slack can't be negative."
        )
    node_hashes, node_shards = zip(*build_hash_ring(shards, virtual_nodes))
    df, order_cols = _stored(df) if keep_order else (df, {})
    keyed = nest_columns(
        df, point=F.xxhash64(key), draw=F.xxhash64(id_col, key), **order_cols
    )
    duplicate_keys = settle(keyed.groupBy("point").count().filter("count > 1"), "keys")
    queue = _find_successor_node(F.col("point"), node_hashes) + F.when(
        F.col("count").isNull(), len(node_hashes)
    ).otherwise(0)
    queued = settle(
        keyed.join(duplicate_keys, "point", "left").select(
            "row", "draw", *order_cols, queue.alias("queue")
        ),
        "queues",
    )

    counts_by_queue = dict(queued.groupBy("queue").count().collect())
    queue_sizes = [
        counts_by_queue.get(queue, 0) for queue in range(2 * len(node_hashes))
    ]
    routes = list(
        _plan_routes(
            queue_sizes,
            node_shards,
            compute_shard_capacities(sum(queue_sizes), shards, slack),
        )
    )
    routes_expr = F.inline(F.from_json(F.lit(json.dumps(routes)), _ROUTES_SCHEMA))
    routes_df = F.broadcast(
        df.sparkSession.range(1, numPartitions=1).select(routes_expr)
    )

    def join_routes(ranked: DataFrame) -> DataFrame:
        return ranked.join(routes_df, "queue").filter(
            "rank >= first_rank AND rank < end_rank"
        )

    if keep_order:
        # Only the few queues that are split across shards need ranks to look up their routes.
        is_split = F.array_contains(
            long_array_literal([-1, *(r["queue"] for r in routes if r["first_rank"])]),
            F.col("queue"),
        )
        unsplit = queued.filter(~is_split).withColumn("rank", F.lit(0))
        assigned = join_routes(
            with_rank(
                queued.filter(is_split), "queue", queue_sizes, "draw"
            ).unionByName(unsplit)
        )
        assigned = with_rank_by_slices(
            assigned, "shard", "file", "line"
        ).withColumnRenamed("rank", "slot")
    else:
        assigned = join_routes(with_rank(queued, "queue", queue_sizes, "draw"))
        assigned = assigned.withColumn("slot", F.expr("first_slot + rank - first_rank"))
    return unnest_columns(assigned, "shard", "slot", "hops")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return (hash, shard) for every node, sorted by hash. A node's hash is independent of the other shards."""
    return sorted(
        (
            int.from_bytes(
                hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], signed=True
            ),
            shard,
        )
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard."""
    if slack:
        return [ceil(n_rows * (1 + slack) / shards)] * shards
    return [n_rows // shards + (shard < n_rows % shards) for shard in range(shards)]


def _stored(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df``, materialized if not already backed by Parquet, and its ``file`` and ``line`` metadata columns."""
    try:
        df.select(df.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        df = settle(df, "ordered")
    metadata = df.metadataColumn("_metadata")
    return df, {"file": metadata["file_path"], "line": metadata["row_index"]}


def _find_successor_node(key_hash: Column, node_hashes: Sequence[int]) -> Column:
    """Return the index of the first ring node at or after ``key_hash``, using binary search."""
    nodes = long_array_literal(node_hashes)
    steps = F.lit([1 << bit for bit in reversed(range(len(node_hashes).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(nodes, index + step - 1) < key_hash, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance) % len(node_hashes)


def _plan_routes(
    queue_sizes: Sequence[int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[dict]:
    """Assign each queue in order to its node's shard, routing overflow to the following nodes."""
    loads = [0] * len(capacities)
    for queue, size in enumerate(queue_sizes):
        rank = hops = 0
        while rank < size:
            shard = node_shards[(queue + hops) % len(node_shards)]
            if n_assigned := min(size - rank, capacities[shard] - loads[shard]):
                rank_range = {"first_rank": rank, "end_rank": rank + n_assigned}
                yield {
                    "queue": queue,
                    **rank_range,
                    "shard": shard,
                    "first_slot": loads[shard],
                    "hops": hops,
                }
            rank, hops, loads[shard] = (
                rank + n_assigned,
                hops + 1,
                loads[shard] + n_assigned,
            )
