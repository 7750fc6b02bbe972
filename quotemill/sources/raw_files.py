"""Read landed files as rows of ``file_name``, ``created_at`` and ``csv_text``.

A location points either to individual files or, if it ends in ``.parquet``, to a packed table of such
rows, the preferred format for many small files. Individual files are listed and read on the executors.
Their rows also have a ``read_error`` column: an unreadable file yields empty text instead of failing the job.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotemill.folder import Folder
from quotemill.functions import names
from quotemill.functions.sql import with_sql_columns, create_small_dataframe
from quotemill.sources.listing import list_files
from quotemill.sources.objects import NOT_FOUND, fetch_texts
from quotemill.sources.parquet import read_table, semi_join, stream_table
from quotemill.workspace import materialize


def read_raw_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a single file of any name, or the raw CSV files in a packed table or a folder treated as ``raw/``."""
    if is_packed_table(location):
        return read_table(spark, location, "raw_files").filter(
            names.is_raw_csv("file_name")
        )
    source = Folder(spark, location)
    if source.is_file():
        root, _, name = source.uri.rpartition("/")
        listing_df = _with_raw_file_name(
            create_small_dataframe(spark, [(name,)], "name string")
        )
    else:
        root = source.uri
        listing_df = _with_raw_file_name(
            list_files(spark.range(1, numPartitions=1), root)
        ).filter(names.is_raw_csv("file_name"))
    # Materialize the listing so every step of the job sees the same files, even if more arrive while it runs.
    return fetch_texts(materialize(listing_df, "listing"), f"{root}/", "name")


def stream_raw_files(
    spark: SparkSession, location: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream new files that pass ``filter_watched_files`` from the ``raw/`` folder at ``location``.

    A folder is listed on every trigger, and file names are deduplicated through the state store.
    ``files_per_batch`` only limits the Parquet files of a packed table.
    """
    if is_packed_table(location):
        return filter_watched_files(
            stream_table(spark, location, "raw_files", files_per_batch)
        )
    triggers_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    listing_df = filter_watched_files(
        _with_raw_file_name(list_files(triggers_df, Folder(spark, location).uri))
    )
    return fetch_texts(listing_df.dropDuplicates(["name"]), location, "name")


def filter_watched_files(files_df: DataFrame) -> DataFrame:
    """Keep the raw CSV files that trigger scoring, excluding outputs and temporary files."""
    return files_df.filter(
        f"{names.is_raw_csv('file_name')} AND NOT {names.is_ignored('file_name')}"
    )


def fetch_files(requested_df: DataFrame, lake: str) -> DataFrame:
    """Read each ``file_name`` in ``requested_df`` from the ``lake`` root, skipping missing files."""
    requested_df = requested_df.select("file_name").distinct()
    if is_packed_table(lake):
        return semi_join(
            read_table(requested_df.sparkSession, lake, "raw_files"), requested_df
        )
    return fetch_texts(requested_df, lake).filter(
        f"read_error IS DISTINCT FROM '{NOT_FOUND}'"
    )


def require_files(requested_df: DataFrame, lake: str) -> DataFrame:
    """Read files as in ``fetch_files``, but return a row with a ``read_error`` for each missing file."""
    requested_df = requested_df.select("file_name").distinct()
    if not is_packed_table(lake):
        return fetch_texts(requested_df, lake)
    missing_df = requested_df.join(
        read_table(requested_df.sparkSession, lake, "raw_files"),
        "file_name",
        "left_anti",
    )
    missing_df = with_sql_columns(
        missing_df, csv_text="''", read_error=f"'{NOT_FOUND}'"
    )
    return fetch_files(requested_df, lake).unionByName(
        missing_df, allowMissingColumns=True
    )


def read_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read arbitrary paths as in ``require_files``. ``file_name`` is the full path, prefixed by any host or bucket."""
    files_by_root: dict[str, set[tuple[str, str]]] = {}
    for path in paths:
        root, name = Folder(spark, path).split_root()
        files_by_root.setdefault(root, set()).add(
            (root.partition("//")[2] + name, name)
        )
    listings = {
        root: create_small_dataframe(spark, rows, "file_name string, name string")
        for root, rows in files_by_root.items()
    }
    return reduce(
        lambda acc, df: acc.union(df),
        (fetch_texts(listings[root], root, "name") for root in listings),
    )


def is_packed_table(location: str) -> bool:
    """Return True if the location is a Parquet table of file contents rather than individual files."""
    return location.rstrip("/").endswith(".parquet")


def is_fetched(df: DataFrame) -> bool:
    """Return True if ``df`` is read from individual files rather than from a packed table."""
    return "read_error" in df.columns


def _with_raw_file_name(listing_df: DataFrame) -> DataFrame:
    return with_sql_columns(listing_df, file_name="concat('raw/', name)")
