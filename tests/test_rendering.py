"""Tests for batched text formatting of computed doubles."""

import numpy as np
import pyarrow as pa

from quotemill.functions.sql import create_small_dataframe
from quotemill.series import SeriesSpec
from quotemill.sources.objects import write_lines

EDGE_CASE_VALUES = [
    0.0,
    -0.0,
    1.0,
    -250.0,
    0.1,
    1e-3,
    9.5e-4,
    9999999.0,
    1e7,
    -1.25e12,
    1e-300,
    np.inf,
    -np.inf,
    np.nan,
    None,
]


def write_and_read_lines(df, output_dir, line_expr, **options):
    write_lines(
        df,
        str(output_dir),
        SeriesSpec(("name",), ("place",)),
        "name",
        "'head'",
        line_expr,
        **options,
    )
    return (output_dir / "a").read_text().splitlines()


def test_double_formatting_matches_string_cast(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        [("a", *case) for case in enumerate(EDGE_CASE_VALUES)],
        "name string, place int, value double",
    )
    cast_values = [
        text
        for (text,) in df.orderBy("place")
        .selectExpr("coalesce(string(value), '')")
        .collect()
    ]
    expected = [
        "head",
        *(
            f"a,{text},{text},{position}"
            for position, text in enumerate(cast_values)
            if position != 2
        ),
    ]
    line_expr = "if(place != 2, struct(name, array(value, value), string(place)), NULL)"
    assert write_and_read_lines(df, tmp_path / "ahead", line_expr) == expected
    assert (
        write_and_read_lines(
            df,
            tmp_path / "in place",
            line_expr,
            enrich=lambda partitioned_df: partitioned_df,
        )
        == expected
    )


def test_doubles_round_trip_without_precision_loss(spark, tmp_path):
    values = np.random.default_rng(1).normal(size=3000) * np.logspace(-12, 12, 3000)
    df = spark.createDataFrame(
        pa.table({"name": ["a"] * 3000, "place": range(3000), "value": values})
    )
    assert (
        list(map(float, write_and_read_lines(df, tmp_path, "struct(array(value))")[1:]))
        == values.tolist()
    )
