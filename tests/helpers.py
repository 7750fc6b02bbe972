"""Helpers for building small test inputs and comparing results."""

from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import date, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from quotemill.functions.sql import create_small_dataframe
from quotemill.queries import sql
from quotemill.schema import OHLCV, TABLE_SCHEMAS, build_ddl

SPECIAL_FILE_NAMES = ("NYSE:IBM.csv", "_B.csv", ".INX.csv")


def with_query_result(
    query: str, data_dir_fixture: str = "sample_dir"
) -> pytest.MarkDecorator:
    """Parametrize the ``result`` fixture to return the output of ``query`` on the named data directory fixture."""
    return pytest.mark.parametrize(
        "result", [(query, data_dir_fixture)], indirect=True, ids=[query]
    )


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def make_bars(spark, **series) -> DataFrame:
    """Create bars on consecutive days from lists of (open, high, low, close, volume), one list per ticker."""
    rows = [
        (ticker, day(offset), *bar)
        for ticker, bars in series.items()
        for offset, bar in enumerate(bars)
    ]
    return create_small_dataframe(
        spark, reversed(rows), build_ddl(("ticker", "bar_date", *OHLCV))
    )


def collect_column(df: DataFrame, column: str, order: str = "bar_date") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order])]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def write_edge_case_files(folder: Path, text: str) -> None:
    """Create files with names that Spark's readers hide or reject, an empty file, and an unreadable symlink loop."""
    for name in SPECIAL_FILE_NAMES:
        (folder / name).write_text(text)
    (folder / "empty.csv").touch()
    (folder / "loop.csv").symlink_to("loop.csv")


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def read_file_texts(folder: Path, pattern: str = "*") -> dict[str, str]:
    """Return the text of every matching file under ``folder``, keyed by relative path."""
    paths = [path for path in folder.rglob(pattern) if path.is_file()]
    return {
        path.relative_to(folder).as_posix(): path.read_text(encoding="utf-8")
        for path in paths
    }


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def run_reference_sql(data_dir: str, query: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB."""
    return run_duckdb(data_dir, sql.build_statement(query))


def load_series(data_dir: str, needs: Sequence[str] = ()) -> dict[str, list[dict]]:
    """Load each ticker's cleaned daily bars in date order, skipping bars with a null in any ``needs`` column."""
    series = {}
    for bar in (
        run_reference_sql(data_dir, "clean_daily").sort_by("bar_date").to_pylist()
    ):
        if all(bar[name] is not None for name in needs):
            series.setdefault(bar["ticker"], []).append(bar)
    return series


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a small tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    approx_columns = [
        field.name
        for field in actual.schema
        if field.type == pa.float64() or pa.types.is_list(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in approx_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert actual_value == expected_value, (
                name,
                actual.slice(i, 1).to_pylist(),
                expected.slice(i, 1).to_pylist(),
            )
    for name in approx_columns:
        actual_value = actual[name]
        expected_value = expected[name]
        if pa.types.is_list(actual_value.type):
            actual_value = pc.list_flatten(actual_value)
            expected_value = pc.list_flatten(expected_value)
        assert actual_value.is_null().equals(expected_value.is_null()), name
        np.testing.assert_allclose(
            actual_value.to_numpy(),
            expected_value.to_numpy(),
            rtol=1e-9,
            atol=1e-8,
            err_msg=name,
        )
