"""Tests for object storage, upsertable tables and scratch space."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quotemill import workspace
from quotemill.functions.sql import create_small_dataframe
from quotemill.series import SeriesSpec
from quotemill.sources import objects
from quotemill.sources.parquet import read_table, semi_join
from tests.helpers import assert_same_rows, get_physical_plan, read_file_texts

SCHEMA = "key int, version int, value string"


def test_unsafe_names_are_sanitized_without_collisions():
    assert (
        objects.sanitize_object_name("raw/^A=X (cópia).csv") == "raw/^A=X (cópia).csv"
    )
    unsafe_names = [
        "../a",
        "/a",
        "raw//a",
        "raw/./a",
        "raw/_a",
        "raw/a:b",
        "raw/a\0b",
        "a" * 300,
        "a/" * 3000,
        "é" * 200,
    ]
    sanitized_names = [objects.sanitize_object_name(name) for name in unsafe_names]
    assert len(set(sanitized_names)) == len(unsafe_names)
    assert all(
        len(path) < 200 and all(part[0] not in "._" for part in path.split("/"))
        for path in sanitized_names
    )


@pytest.mark.parametrize(
    "stem",
    ["_a", "a:b", "a" * 3000, "a/" * 3000],
    ids=["hidden", "colon", "long", "deep"],
)
def test_sanitized_name_preserves_output_suffix(stem):
    assert objects.sanitize_object_name(f"processed/{stem}_output/part-0.csv").endswith(
        "_output/part-0.csv"
    )


def test_multi_batch_objects_round_trip_in_parts(spark, tmp_path):
    df = spark.range(45_000).selectExpr(
        "if(id % 9 = 0, 'small', 'large') AS file_name", "id"
    )
    series = SeriesSpec(("file_name",), ("id",))
    manifest_df = objects.write_lines(
        df, str(tmp_path), series, "file_name", "'head'", "string(id)", receipt=["id"]
    )
    assert sorted(manifest_df.collect()) == [
        ("large", 40_000, 44_999, 40_000),
        ("small", 5000, 44_991, 5000),
    ]
    file_contents = read_file_texts(tmp_path)
    assert file_contents.keys() == {"small", "large"}
    assert file_contents["large"].split() == [
        "head",
        *(str(n) for n in range(45_000) if n % 9),
    ]

    parts = [
        row.csv_text.split()
        for row in objects.fetch_texts(manifest_df, str(tmp_path), parts="7").collect()
    ]
    assert [part[0] for part in parts] == ["head"] * 14
    assert sorted(int(line) for part in parts for line in part[1:]) == list(
        range(45_000)
    )


def test_task_failure_during_write_leaves_no_partial_object(spark, tmp_path):
    @F.udf("string")
    def fail_on_first_attempt(row_id):
        if row_id == 35_000 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")
        return str(row_id)

    def with_line(partitioned_df):
        return partitioned_df.withColumn("line", fail_on_first_attempt("id"))

    df = spark.range(40_000).selectExpr("'a.csv' AS name", "id")
    series = SeriesSpec(("name",), ("id",))
    manifest_df = objects.write_lines(
        df, str(tmp_path), series, "name", "'head'", "line", enrich=with_line
    )
    assert [row.lines for row in manifest_df.collect()] == [40_000]
    assert [row.value for row in spark.read.text(str(tmp_path)).collect()] == [
        "head",
        *map(str, range(40_000)),
    ]


@pytest.mark.parametrize("strangers", [0, 500])
def test_semi_join_pushes_down_small_key_sets_and_joins_large_ones(
    spark, odd_dir, strangers
):
    bars_df = read_table(spark, f"{odd_dir}/daily_bars.parquet", "daily_bars")
    keys_df = create_small_dataframe(
        spark,
        zip(["ONE", "ONE", "", None, *map(str, range(strangers))]),
        "ticker string",
    )
    matched_df = semi_join(bars_df, keys_df)
    assert ("Join" if strangers else "In(ticker") in get_physical_plan(matched_df)
    assert_same_rows(matched_df, bars_df.filter("ticker IN ('ONE', '')"))


def test_scratch_folder_is_created_in_checkpoint_dir_and_removed_on_scope_exit(spark):
    outer_dir = Path(
        workspace.create_scratch_folder(spark, "outer").removeprefix("file:")
    )
    with workspace.scratch_scope():
        inner_dir = Path(
            workspace.create_scratch_folder(spark, "inner").removeprefix("file:")
        )
        assert inner_dir.is_dir() and inner_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_dir.is_dir() and not inner_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.create_scratch_folder(cluster_session, "anything")
