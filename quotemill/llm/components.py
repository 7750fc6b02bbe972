"""Connected components of a graph represented as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import settle

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable ID) for every node in ``edges``.

    ``edges`` should be materialized and have ``left_id`` and ``right_id`` columns. Each round contracts the
    graph by merging every node into its lowest-ranked neighbour. The first round ranks by ID and collapses
    stars immediately. Later rounds rank by hash, which shrinks even a path graph by a constant factor.
    Once at most ``max_edges_per_task`` edges remain, a single task finishes in memory. High-degree nodes
    only go through partial aggregations and joins, whose skewed partitions adaptive query execution splits.
    """
    return _contract_graph(edges, max_edges_per_task, depth=0)


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node of an in-memory graph over ``range(num_nodes)``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _contract_graph(edges: DataFrame, max_edges_per_task: int, depth: int) -> DataFrame:
    if depth and edges.count() <= max_edges_per_task:
        return edges.groupBy(F.lit(True).alias("rest")).applyInArrow(
            _label_components_locally, "doc_id long, component_id long"
        )

    ranked_endpoints = [
        F.struct(
            (F.xxhash64(id_col, F.lit(depth)) if depth else F.col(id_col)).alias(
                "rank"
            ),
            F.col(id_col).alias("id"),
        )
        for id_col in ("left_id", "right_id")
    ]
    endpoints_df = edges.select(
        F.explode(F.array("left_id", "right_id")).alias("doc_id"),
        F.least(*ranked_endpoints).alias("least"),
    )
    parents_df = settle(
        endpoints_df.groupBy("doc_id").agg(
            F.min_by("least.id", "least.rank").alias("parent")
        ),
        "parents",
    )
    contracted_edges_df = (
        edges.join(parents_df.toDF("left_id", "one"), "left_id")
        .join(parents_df.toDF("right_id", "other"), "right_id")
        .filter("one != other")
        .selectExpr("least(one, other) AS left_id", "greatest(one, other) AS right_id")
    )
    parent_roots_df = _contract_graph(
        settle(contracted_edges_df.distinct(), "edges"), max_edges_per_task, depth + 1
    ).toDF("parent", "root")
    labelled_df = parents_df.join(parent_roots_df, "parent", "left").selectExpr(
        "doc_id", "coalesce(root, parent) AS root"
    )
    if not depth:
        return labelled_df.toDF("doc_id", "component_id")
    labelled_df = settle(labelled_df, "components")
    component_ids_df = settle(
        labelled_df.groupBy("root").agg(F.min("doc_id").alias("component_id")), "roots"
    )
    return labelled_df.join(component_ids_df, "root").drop("root")


def _label_components_locally(edges: pa.Table) -> pa.Table:
    ids, node_indices = np.unique(
        np.concatenate([edges["left_id"], edges["right_id"]]), return_inverse=True
    )
    return pa.table(
        {
            "doc_id": ids,
            "component_id": ids[
                local_connected_components(len(ids), *np.split(node_indices, 2))
            ],
        }
    )
