"""Queries that ingest, parse, validate and process raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import with_sql_columns
from quotemill.operators.history import get_latest_snapshots
from quotemill.plans import files, ingest
from quotemill.queries.tables import AS_OF, RUN_TIME, Tables
from quotemill.schema import BAR_VALUES, COLUMN_TYPES, OHLCV
from quotemill.sources import bar_csv
from quotemill.sources.series_folder import SeriesFolder
from quotemill.workspace import create_scratch_folder


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five years of daily bars for each requested ticker."""
    tables = Tables(spark, data_dir)
    return ingest.get_price_history(
        tables.read("daily_bars"), tables.read("download_requests"), AS_OF
    )


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a raw CSV file for every request that has data, and report each request's outcome."""
    tables = Tables(spark, data_dir)
    return ingest.ingest(
        tables.read("download_requests"),
        tables.read("daily_bars"),
        create_scratch_folder(spark, "lake"),
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw CSV files into typed rows, skipping malformed lines."""
    bars = bar_csv.parse_bars(Tables(spark, data_dir).raw_csv_files())
    return bars.select("file_name", "line_no", "ticker", "bar_date", *BAR_VALUES)


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted lines, rejected lines and missing columns for each raw CSV file."""
    quarantine_path = f"{create_scratch_folder(spark, 'audit')}/quarantine"
    return files.audit_files(
        Tables(spark, data_dir).raw_csv_files(), quarantine_path
    ).drop("read_error")


def tag_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each row with its file's ticker and snapshot timestamp, and flag ticker mismatches."""
    parsed = bar_csv.parse_bars(
        bar_csv.with_download_tags(Tables(spark, data_dir).raw_csv_files())
    )
    tagged = bar_csv.with_tagged_ticker(parsed)
    return tagged.select(
        "file_name", "line_no", "bar_date", "ticker", "snapshot_at", "mismatch"
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV per ticker from the archive, overwrite requested tickers with provider data, and read them back."""
    column_types = {
        name: COLUMN_TYPES[name] for name in ("ticker", "bar_date", *OHLCV)
    } | {"origin": "string"}
    folder = SeriesFolder(spark, create_scratch_folder(spark, "series"), column_types)
    folder.write(
        with_sql_columns(
            get_latest_snapshots(Tables(spark, data_dir).read("snapshot_bars")),
            origin="'archive'",
        )
    )
    folder.write(with_sql_columns(price_history(spark, data_dir), origin="'provider'"))
    return folder.read()


def indicator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature file for each raw CSV file and return the written rows."""
    output_folder = create_scratch_folder(spark, "features")
    report = files.build_features(
        bar_csv.BarFiles(Tables(spark, data_dir).raw_csv_files()),
        output_folder,
        RUN_TIME,
    )
    return files.read_features(report, output_folder)


def prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a prediction file for each raw CSV file and return the written rows."""
    tables = Tables(spark, data_dir)
    output_folder = create_scratch_folder(spark, "predictions")
    report = files.score_files(
        bar_csv.BarFiles(tables.raw_csv_files()),
        tables.models.newest(),
        output_folder,
        RUN_TIME,
    )
    return files.read_predictions(report, output_folder)


def request_to_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and scoring end to end, returning a next-close forecast for each request."""
    tables = Tables(spark, data_dir)
    requests = tables.read("download_requests")
    bars = tables.read("daily_bars")
    return files.forecast_requests(
        requests,
        bars,
        tables.models.newest(),
        create_scratch_folder(spark, "lake"),
        RUN_TIME,
    )
