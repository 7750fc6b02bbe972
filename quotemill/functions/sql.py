"""Helpers for composing DataFrames from SQL expressions."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_sql_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per SQL expression, all in a single projection."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def aggregate_by(
    rows: DataFrame, keys: Iterable[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute one column per SQL aggregate."""
    columns = [
        F.expr(f"{aggregate} AS {quoted(name)}")
        for name, aggregate in aggregates.items()
    ]
    return rows.groupBy(*keys).agg(*columns)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame whose size is known to the optimizer and that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal from zero or more strings."""
    return f"cast(array({', '.join(map(text, values))}) AS array<string>)"


def double_literal(value: float) -> str:
    """Format a number as a double literal. Spark would parse a bare ``0.5`` as a decimal."""
    return f"double('{float(value)!r}')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all of the columns are non-null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) + ")"


def struct_of(columns: Iterable[str]) -> str:
    """Combine columns into a struct for null-safe, field-by-field comparison."""
    return "struct(" + ", ".join(map(quoted, columns)) + ")"
