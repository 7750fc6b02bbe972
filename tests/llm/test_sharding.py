import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from quotemill.llm import queries
from quotemill.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    write_shards,
)
from quotemill.workspace import store
from tests.helpers import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents


def assert_balanced_and_contiguous(rows, shards=8):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(shards)
    ]
    assert slots == [
        list(range(capacity))
        for capacity in compute_shard_capacities(len(rows), shards, 0)
    ]


@pytest.mark.parametrize("slack", [0, 0.1])
def test_hash_ring_probing_skips_only_full_shards(spark, slack):
    docs_df = make_documents(spark, ["hot"] * 700 + [f"text {n}" for n in range(1303)])
    sharded_df = assign_shards(docs_df, virtual_nodes=4, slack=slack)
    rows = sharded_df.selectExpr("*", "xxhash64(text) AS point").collect()
    ring_positions, ring_shards = zip(*build_hash_ring(8, 4))
    loads = Counter(row.shard for row in rows)
    capacities = compute_shard_capacities(2003, 8, slack)
    assert len(rows) == 2003 and all(
        loads[shard] <= capacities[shard] for shard in loads
    )
    for row in rows:
        *skipped_shards, final_shard = (
            ring_shards[(bisect_left(ring_positions, row.point) + hop) % 32]
            for hop in range(row.hops + 1)
        )
        assert final_shard == row.shard and all(
            loads[shard] == capacities[shard] for shard in skipped_shards
        )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", get_physical_plan(sharded_df)
    )


def test_adding_shard_moves_few_rows_and_duplicates_are_colocated(spark):
    docs_df = make_documents(spark, [f"text {n % 8000}" for n in range(9000)])
    before, after = (
        collect_by_id(assign_shards(docs_df, shards), "shard") for shards in (8, 9)
    )
    assert Counter(after.values()) == dict.fromkeys(range(9), 1000)
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1600
    assert all(before[n] == before[n + 8000] for n in range(1000))


def test_edge_case_rows_preserve_columns_and_are_written_in_slot_order(spark, tmp_path):
    texts = corpus.EDGE_CASE_TEXTS * 3
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts), None, None)
    )
    sharded_df = assign_shards(docs_df.selectExpr("'old' AS Shard", "*"), shards=4)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot", "hops"]
    rows = sharded_df.collect()
    assert Counter(row[:-3] for row in rows) == Counter(map(tuple, docs_df.collect()))
    assert_balanced_and_contiguous(rows, shards=4)
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(6))


@pytest.mark.parametrize("from_files", [True, False])
def test_keep_order_assigns_slots_in_input_order(spark, tmp_path, from_files):
    docs_df = make_documents(
        spark, [f"text {n % 900}" for n in range(1001)]
    ).selectExpr("*", "'mine' AS _metadata")
    sorted_df = docs_df.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id")
    sharded_df = assign_shards(
        store(sorted_df, f"{tmp_path}/mix") if from_files else sorted_df,
        keep_order=True,
    )
    rows = sorted(sharded_df.collect())
    assert all(
        [row.slot for row in rows if row.shard == n] == list(range(125 + (n == 0)))
        for n in range(8)
    )
    assert {row.doc_id: row.shard for row in rows} == collect_by_id(
        assign_shards(docs_df), "shard"
    )


def test_shard_manifest_matches_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in corpus.stored(sample_dir, "documents")
    }
    rows = queries.shard_manifest(spark, sample_dir).collect()
    shards_by_text = defaultdict(set)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert_balanced_and_contiguous(rows)
    for row in rows:
        text_bytes = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "rows",
            None,
        )
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
