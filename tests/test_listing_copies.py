"""Tests for joining training list entries to the rows of their files, using synthetic data."""

import pytest

from quotemill.functions.sql import create_small_dataframe
from quotemill.plans.training import TrainingList
from quotemill.sources.bar_csv import BarFiles
from tests.helpers import day, get_physical_plan


@pytest.mark.parametrize(("listings", "is_spread"), [(4, False), (14, True)])
def test_join_is_salted_only_for_frequently_listed_file(spark, listings, is_spread):
    text = "Date,Close\n" + "".join(f"{day(n)},{n}\n" for n in range(5))
    files = BarFiles(
        create_small_dataframe(
            spark, [("a", text), ("b", text)], "file_name string, csv_text string"
        )
    )
    names = ["b", *["a"] * listings, "missing", None]
    training_list = TrainingList(
        create_small_dataframe(
            spark, enumerate(names), "entry_id bigint, file_name string"
        ),
        files,
    )
    pooled_df = training_list.split_pooled(files.bars)
    per_entry_df = training_list.split_each(files.bars)
    assert ["_salt" in get_physical_plan(df) for df in (pooled_df, per_entry_df)] == [
        is_spread
    ] * 2

    entry_rows = [(entry, n) for entry in range(listings + 1) for n in range(5)]
    actual = pooled_df.select(
        "entry_id", "close_price", "example_index", "split"
    ).collect()
    assert sorted(actual) == [
        (*row, n, "test" if n >= 4 * (listings + 1) else "train")
        for n, row in enumerate(entry_rows)
    ]
    actual = per_entry_df.select("entry_id", "close_price", "split").collect()
    assert sorted(actual) == [
        (entry, n, "test" if n == 4 else "train") for entry, n in entry_rows
    ]
