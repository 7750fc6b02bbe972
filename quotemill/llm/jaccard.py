"""Exact Jaccard similarity self-join on word shingles, using blocked sparse matrix multiplication.

Multiplying the document-shingle incidence matrix by its transpose gives every pairwise overlap. Bounds
derived from the set sizes prune the blocks that cannot contain a similar pair:

* Overlap filter: a document is dropped unless it shares ``threshold * size`` of its shingles with others.
* Prefix filter: with shingles ordered from rare to common, similar documents share one among the first
  ``size - ceil(threshold * size) + 1`` of each. Documents with the same prefix shingle go into one block,
  keyed by the smallest of them (the pivot), so the many shingles of one group produce a single block.
* Positional filter: a document is excluded from a block if too few shingles remain from that position to
  match even the smallest document. Pages that merely share a long template are therefore never compared.

Blocks are split into tiles of bounded size. Each tile accumulates its overlap counts and discards pairs
whose overlap is below ``threshold / (1 + threshold)`` times the sum of their sizes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quotemill.llm.arrays import (
    sizes_to_offsets,
    distinct,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from quotemill.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    Magnitudes,
    deduplicate_documents,
)
from quotemill.llm.components import connected_components, local_connected_components
from quotemill.llm.frames import settle
from quotemill.llm.incidence import count_pairwise_overlaps, shingle_hashes
from quotemill.workspace import create_scratch_folder, scratch_scope, store

_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, n_shared long, digest binary, shared binary, prefix array<long>"
_EDGE_SCHEMA = "left_id long, right_id long"


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be above 0 and at most 100 percent."
            )

    def shingles(self, block: pa.Table) -> np.ndarray:
        return shingle_hashes(block["text"], self.shingle_words)[0]

    def matrix_rows(self, block: pa.Table, get_magnitudes: Magnitudes) -> pa.Table:
        """Return each document's shingle count and, if a match is possible, its shared shingles from rare to common."""
        hashes, offsets = shingle_hashes(block["text"], self.shingle_words)
        shingles, shingle_indices = np.unique(hashes, return_inverse=True)
        magnitudes = get_magnitudes(shingles).astype(np.int64)
        entries = distinct(
            offsets_to_row_indices(offsets) << 40
            | magnitudes[shingle_indices] << 32
            | shingle_indices
        )
        n_shingles = np.bincount(entries >> 40, minlength=len(block))
        entries = entries[entries >> 32 & 0xFF > 0]
        n_shared = np.bincount(entries >> 40, minlength=len(block))
        min_overlap = np.maximum(-(-n_shingles * self.percent // 100), 1)
        n_shared[n_shared < min_overlap] = 0
        shared, offsets = shingles[
            entries[n_shared[entries >> 40] > 0] & 0xFFFFFFFF
        ], sizes_to_offsets(n_shared)
        # Shingles unique to a document are the rarest, so they occupy the first positions of its prefix.
        n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
        prefix = shared[concat_ranges(offsets[:-1], n_prefix)].view(np.int64)
        all_shared = (n_shared == n_shingles) & (n_shingles > 0)
        digests = [
            xxh3_128_digest(shared[start:end]) if is_fully_shared else None
            for start, end, is_fully_shared in zip(offsets, offsets[1:], all_shared)
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": n_shingles,
                "n_shared": n_shared,
                "digest": pa.array(digests, pa.binary()),
                "shared": pack_binary(shared, offsets),
                "prefix": pa.ListArray.from_arrays(
                    pa.array(sizes_to_offsets(n_prefix), pa.int32()), prefix
                ),
            }
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return all similar pairs between a tile's two row strips, or within the single strip of a diagonal tile."""
        strip_ids = tile["strip"].to_numpy()
        is_diagonal = tile["low"][0] == tile["high"][0]
        left, right = (
            tile.filter(strip_ids == tile[side][0].as_py()) for side in ("low", "high")
        )
        overlaps = count_pairwise_overlaps(
            unpack_binary(left["shared"], np.uint64),
            unpack_binary(right["shared"], np.uint64),
        )
        size_sums = np.add.outer(
            left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy()
        )
        is_similar = overlaps * (100 + self.percent) >= size_sums * self.percent
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if is_diagonal else is_similar
        )
        left_ids = left["doc_id"].to_numpy()[rows]
        right_ids = right["doc_id"].to_numpy()[columns]
        return pa.table(
            {
                "left_id": np.minimum(left_ids, right_ids),
                "right_id": np.maximum(left_ids, right_ids),
                "n_common": overlaps[rows, columns],
                "n_union": size_sums[rows, columns] - overlaps[rows, columns],
            }
        )

    def spanning_edges(self, tile: pa.Table) -> pa.Table:
        """Reduce the tile's similar pairs to at most one edge per row, preserving the connected components."""
        edges = self.links(tile)
        doc_ids = distinct(tile["doc_id"].to_numpy())
        endpoints = (
            np.searchsorted(doc_ids, edges[id_col].to_numpy())
            for id_col in ("left_id", "right_id")
        )
        roots = doc_ids[local_connected_components(len(doc_ids), *endpoints)]
        return pa.table(
            {"left_id": roots[roots != doc_ids], "right_id": doc_ids[roots != doc_ids]}
        )


@dataclass(frozen=True)
class TilingSettings:
    """Tuning parameters for partitioning the work. They do not affect the results."""

    block_bytes: int = BLOCK_BYTES
    strip_rows: int = 512
    strip_entries: int = 500_000
    scouts: int = 32


class JaccardJoin:
    """Similarity self-join that finds near-duplicate documents in a corpus.

    Texts are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than the shingle size is one shingle. Null or blank texts have no shingles and,
    like rows with a null ID, never match. Rows with the same ID and text count as one document; an ID
    with multiple texts can match on any of them. An empty corpus gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilaritySettings = SimilaritySettings(),
        tiling: TilingSettings = TilingSettings(),
    ):
        self._similarity = similarity
        self._tiling = tiling
        incidence_df = DocumentBlocks(docs, tiling.block_bytes).with_key_counts(
            similarity.shingles, similarity.matrix_rows, _SHINGLE_SET_SCHEMA
        )
        self._rows = settle(incidence_df, "incidence")
        self._candidates = self._rows.filter("n_shared > 0 AND doc_id IS NOT NULL")
        digests_df = self._candidates.filter("digest IS NOT NULL").select(
            "digest", "doc_id"
        )
        canonical_ids_df = settle(
            digests_df.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "sets"
        )
        self._copies = settle(
            digests_df.join(canonical_ids_df, "digest").filter("doc_id != first_id"),
            "copies",
        )
        self._members = settle(self._block_members(), "blocks")

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in the document's connected component.

        Pairs are not materialized. In large blocks, a small sample of probe rows is first compared with all
        rows, which connects a large cluster of near duplicates in linear time. Then every pair is compared
        unless both rows are already in the block's largest component, where another edge would be redundant.
        """
        edges_df = self._copies.selectExpr("first_id AS left_id", "doc_id AS right_id")
        members_df = self._members.withColumn("known", F.col("doc_id"))
        sample_size = self._tiling.scouts
        large_blocks_df = settle(
            self._members.groupBy("pivot").count().filter(f"count > {2 * sample_size}"),
            "crowded",
        )
        if not large_blocks_df.isEmpty():
            is_sampled = F.expr(
                f"doc_id = pivot OR pmod(xxhash64(doc_id), count) < {sample_size}"
            )
            sample_edges_df = self._connect(
                self._members.join(large_blocks_df, "pivot").withColumn(
                    "probe", is_sampled
                )
            )
            edges_df = edges_df.union(sample_edges_df)
            members_df = self._members.join(
                connected_components(sample_edges_df), "doc_id", "left"
            )
            members_df = settle(
                members_df.withColumn("known", F.coalesce("component_id", "doc_id")),
                "known",
            )
        components_by_pivot = (
            members_df.groupBy("pivot", "known").count().groupBy("pivot")
        )
        largest_components_df = components_by_pivot.agg(
            F.max(F.struct("count", "known"))["known"].alias("largest"),
            F.count("*").alias("parts"),
        )
        unresolved_df = members_df.join(
            settle(largest_components_df.filter("parts > 1"), "undecided"), "pivot"
        )
        edges_df = edges_df.union(
            self._connect(unresolved_df.withColumn("probe", F.expr("known != largest")))
        )
        labelled_df = self._rows.join(connected_components(edges_df), "doc_id", "left")
        return labelled_df.selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct shingle sets as ``left_id``, ``right_id``, ``n_common`` and ``n_union``.

        Each set is represented by its smallest ID; ``copies`` returns the others. The number of pairs can be
        quadratic, so prefer ``classes`` unless you need the pairs themselves.
        """
        probes_df = self._members.withColumn("probe", F.lit(True))
        return self._multiply(
            probes_df,
            self._similarity.links,
            f"{_EDGE_SCHEMA}, n_common long, n_union long",
        ).distinct()

    def copies(self) -> DataFrame:
        """Return each duplicate's ``doc_id`` with ``first_id``, the smallest ID that has an identical shingle set."""
        return self._copies.select("doc_id", "first_id")

    def _block_members(self) -> DataFrame:
        """Return block assignments as ``pivot``, ``doc_id`` and ``n_shared``. Similar sets share at least one pivot."""
        unique_sets_df = self._candidates.join(
            self._copies, ["doc_id", "digest"], "left_anti"
        )
        prefixes_df = unique_sets_df.select(
            "doc_id",
            "n_shingles",
            "n_shared",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        smallest_doc = F.min(F.struct("n_shingles", "doc_id")).alias("smallest")
        shared_shingles_df = (
            prefixes_df.groupBy("shingle")
            .agg(smallest_doc, F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        pivots_df = shared_shingles_df.selectExpr(
            "shingle", "smallest.doc_id AS pivot", "smallest.n_shingles AS least"
        )
        percent = self._similarity.percent
        positional_filter = (
            f"(n_shared - place) * {100 + percent} >= (n_shingles + least) * {percent}"
        )
        members_df = prefixes_df.join(settle(pivots_df, "pivots"), "shingle").filter(
            positional_filter
        )
        return members_df.groupBy("pivot", "doc_id").agg(
            F.max("n_shared").alias("n_shared")
        )

    def _connect(self, members_df: DataFrame) -> DataFrame:
        return settle(
            self._multiply(members_df, self._similarity.spanning_edges, _EDGE_SCHEMA),
            "links",
        )

    def _multiply(
        self,
        members_df: DataFrame,
        tile_func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``tile_func`` to tiles of matrix rows, pairing each ``probe`` row with every member of its block once."""
        row_weight = F.greatest(
            F.lit(1 / self._tiling.strip_rows),
            F.col("n_shared") / self._tiling.strip_entries,
        )
        row_weight = F.least(row_weight, F.lit(1.0))
        strip_counts_df = members_df.groupBy("pivot").agg(
            F.ceil(F.sum(F.when(F.col("probe"), row_weight).otherwise(0))).alias(
                "probing"
            ),
            F.ceil(F.sum(F.when(F.col("probe"), 0).otherwise(row_weight))).alias(
                "passive"
            ),
        )
        hashed_df = members_df.join(
            settle(strip_counts_df, "strips"), "pivot"
        ).withColumn("draw", F.xxhash64("pivot", "doc_id"))
        assignments_df = hashed_df.selectExpr(
            "pivot",
            "doc_id",
            "if(probe, pmod(draw, probing), probing + pmod(draw, passive)) AS strip",
            "if(probe, probing + passive, probing) AS partners",
        )
        incidence_df = assignments_df.filter("partners > 0").join(
            self._candidates.select("doc_id", "n_shingles", "shared"), "doc_id"
        )
        replicated_df = incidence_df.withColumn(
            "partner", F.explode(F.expr("sequence(0, partners - 1)"))
        )
        tiled_df = replicated_df.withColumns(
            {"low": F.least("strip", "partner"), "high": F.greatest("strip", "partner")}
        )
        tiles = tiled_df.drop("partner", "partners").groupBy("pivot", "low", "high")
        return tiles.applyInArrow(lambda tile: tile_func(tile), schema)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one copy of the document with the smallest ID in each near-duplicate cluster, plus all unmatched rows."""
    folder = create_scratch_folder(docs.sparkSession, "duplicates")
    with scratch_scope():
        components_df = JaccardJoin(docs, similarity).classes()
        duplicate_ids_df = store(
            components_df.filter("doc_id != component_id").select("doc_id"),
            f"{folder}/rows",
        )
    docs = deduplicate_documents(docs)
    return docs.join(
        duplicate_ids_df, docs["doc_id"] == duplicate_ids_df["doc_id"], "left_anti"
    )
