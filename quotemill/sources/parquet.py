"""Read the lake's Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.folder import Folder
from quotemill.functions.clock import timestamp
from quotemill.functions.sql import double_literal
from quotemill.schema import TABLE_SCHEMAS
from quotemill.workspace import create_scratch_folder

_MAX_FILTER_VALUES = 200


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys_df``, using all columns of ``keys_df`` as join keys.

    If the first key is a string with few distinct values, they are pushed down as an IN filter so the
    scan can skip most of the table. This keeps single requests and small batches cheap.
    """
    (first_key, first_key_type), *other_keys = keys_df.dtypes
    if first_key_type == "string":
        key_rows = keys_df.select(first_key).distinct().take(_MAX_FILTER_VALUES + 1)
        if len(key_rows) <= _MAX_FILTER_VALUES:
            df = df.filter(df[first_key].isin([value for (value,) in key_rows]))
            if not other_keys:
                return df
    return df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(*df.columns)


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream that picks up new Parquet files, oldest first."""
    if Folder(spark, path).is_file():
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default, Spark ignores new files that have an old timestamp.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def replay_table(
    df: DataFrame,
    table_name: str,
    time_col: str,
    num_batches: int,
    rows_per_file: int = 1000,
) -> DataFrame:
    """Replay ``df`` as a stream of ``num_batches`` roughly equal micro-batches, ordered by ``time_col``."""
    folder = create_scratch_folder(df.sparkSession, "replay")
    percentiles = ", ".join(
        double_literal(batch / num_batches) for batch in range(1, num_batches + 1)
    )
    row_count, cutoffs = df.selectExpr(
        "count(*)", f"percentile_approx({time_col}, array({percentiles}))"
    ).first()
    files_per_batch = max(row_count // num_batches // rows_per_file, 1)
    remaining_df = df
    for cutoff in map(timestamp, sorted(set(cutoffs or ()))):
        remaining_df.filter(f"{time_col} <= {cutoff}").repartition(
            files_per_batch
        ).write.mode("append").parquet(folder)
        remaining_df = df.filter(f"{time_col} > {cutoff}")
    return stream_table(df.sparkSession, folder, table_name, files_per_batch)
