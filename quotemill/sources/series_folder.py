"""A folder with one CSV file per ticker, where each ticker can be overwritten independently."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quotemill.folder import Folder
from quotemill.functions.csv_fields import render
from quotemill.functions.sql import (
    with_sql_columns,
    finite_or_null,
    quoted,
    create_small_dataframe,
    text,
)
from quotemill.series import BY_TICKER
from quotemill.sources.objects import write_lines


class SeriesFolder:
    """Per-ticker CSV storage. ``columns`` maps column names to SQL types and must include ``ticker`` and ``bar_date``."""

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self._spark = spark
        self._path = path
        self._columns = dict(columns)

    def write(self, bars_df: DataFrame) -> None:
        """Overwrite the file of every ticker in ``bars_df``. Non-finite numbers are written as null."""
        fields = ", ".join(
            render(
                finite_or_null(quoted(name)) if sql_type == "double" else quoted(name),
                sql_type,
            )
            for name, sql_type in self._columns.items()
        )
        write_lines(
            bars_df,
            self._path,
            BY_TICKER,
            name="concat(url_encode(ticker), '.csv')",
            header=text(",".join(self._columns)),
            line=f"concat_ws(',', {fields})",
        )

    def read(self) -> DataFrame:
        """Read all rows in the folder, or return an empty DataFrame if it doesn't exist."""
        schema = ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self._columns.items()
        )
        if not Folder(self._spark, self._path).exists():
            return create_small_dataframe(self._spark, [], schema)
        reader = self._spark.read.options(
            header=True, enforceSchema=False, mode="FAILFAST"
        )
        df = reader.csv(self._path, schema, multiLine=True, lineSep="\n", escape='"')
        return with_sql_columns(df, ticker="coalesce(ticker, '')")
