"""Snapshot archive queries: current state, revisions, data quality and derived tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.clock import timestamp
from quotemill.functions.sql import with_sql_columns
from quotemill.operators import history, quality
from quotemill.operators.history import BAR_KEYS
from quotemill.plans.archive import (
    FeatureTable,
    HistoryTable,
    PredictionArchive,
    quarantine_faulty_bars,
)
from quotemill.queries.tables import RUN_TIME, Tables
from quotemill.schema import INDICATORS, OHLCV
from quotemill.series import BY_SNAPSHOT, BY_TICKER
from quotemill.workspace import create_scratch_folder

UPDATE_CUTOFF = datetime(2025, 5, 1)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars in each ticker's latest snapshot."""
    return history.get_latest_snapshots(
        Tables(spark, data_dir).read("snapshot_bars")
    ).select(*BAR_KEYS, "snapshot_at", *OHLCV)


def consolidated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots into one history per ticker, keeping the latest version of each bar."""
    return history.consolidate_snapshots(Tables(spark, data_dir).read("snapshot_bars"))


def adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one history per ticker, rescaling older snapshots to the latest snapshot's price basis."""
    return history.build_adjusted_history(Tables(spark, data_dir).read("snapshot_bars"))


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with its validity interval (SCD Type 2)."""
    return history.bar_versions(Tables(spark, data_dir).read("snapshot_bars"))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each snapshot added, removed and restated, and whether it was redundant."""
    return history.snapshot_revisions(Tables(spark, data_dir).read("snapshot_bars"))


def archive_overlap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct archived bars per week, for compaction sizing."""
    return history.estimate_weekly_overlap(
        Tables(spark, data_dir).read("snapshot_bars")
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archived bars with missing values, ignoring columns absent from their snapshot."""
    return quality.drop_incomplete(
        Tables(spark, data_dir).read("snapshot_bars"), BY_SNAPSHOT
    )


def bar_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition archived bars into clean and quarantined sets, and return one row per failed check."""
    archive = Tables(spark, data_dir).read("snapshot_bars")
    quarantined = quarantine_faulty_bars(
        archive, f"{create_scratch_folder(spark, 'quality')}/bars"
    )
    return quarantined.selectExpr(*BY_SNAPSHOT.identity, "explode(faults) AS fault")


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more weekdays in each ticker's history, which window frames and labels would span."""
    tables = Tables(spark, data_dir)
    return quality.gaps(tables.daily_bars(), tables.by_ticker)


def history_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a history table, upsert newly landed files and return each bar with its merge outcome."""
    tables = Tables(spark, data_dir)
    history_table = HistoryTable(spark, create_scratch_folder(spark, "history"))
    history_table.merge_archive(tables.read("snapshot_bars"))
    outcomes = history_table.merge_files(tables.raw_csv_files()).select(
        *BAR_KEYS, "outcome"
    )
    return with_sql_columns(
        history_table.read().join(outcomes, list(BAR_KEYS), "left"),
        outcome="coalesce(outcome, 'kept')",
    )


def incremental_indicator_job(
    spark: SparkSession, data_dir: str, cutoff: datetime = UPDATE_CUTOFF
) -> DataFrame:
    """Build the feature table as of ``cutoff``, refresh it with later snapshots and flag the upserted rows."""
    archive = Tables(spark, data_dir).read("snapshot_bars")
    table = FeatureTable(
        spark,
        create_scratch_folder(spark, "feature-table"),
        BY_TICKER.sized_for(archive),
    )
    table.refresh(
        history.consolidate_snapshots(
            archive.filter(f"snapshot_at < {timestamp(cutoff)}")
        )
    )
    upserted = table.refresh(
        history.consolidate_snapshots(
            archive.filter(f"snapshot_at >= {timestamp(cutoff)}")
        )
    )
    flagged = table.read().join(
        upserted.selectExpr(*BAR_KEYS, "true AS refreshed"), list(BAR_KEYS), "left"
    )
    return flagged.selectExpr(
        *BAR_KEYS, "close_price", *INDICATORS, "coalesce(refreshed, false) AS refreshed"
    )


def rescore_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full archive with the latest model and summarise each snapshot's stored predictions."""
    tables = Tables(spark, data_dir)
    predictions = PredictionArchive(spark, create_scratch_folder(spark, "rescored"))
    predictions.rescore(tables.read("snapshot_bars"), tables.models.newest(), RUN_TIME)
    return predictions.summary()
