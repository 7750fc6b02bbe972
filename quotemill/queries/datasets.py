"""Model input queries: labels, train/test splits, feature vectors and feature statistics."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import examples, profiling
from quotemill.queries.tables import Tables
from quotemill.schema import BAR_VALUES, FEATURES
from quotemill.workspace import create_scratch_folder


def next_close_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each archived bar with the date and close of the next bar in the same snapshot."""
    tables = Tables(spark, data_dir)
    labelled = examples.with_target(tables.snapshot_bars(), tables.by_snapshot)
    return labelled.select(
        *tables.by_snapshot.identity, "close_price", "target_date", "target"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors without volume, which is unavailable for market indexes."""
    assembled, feature_names = examples.assemble_features(
        Tables(spark, data_dir).indicators().drop("volume")
    )
    return assembled.selectExpr(
        "ticker", "bar_date", f"{len(feature_names)} AS feature_count", "features"
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled, complete bars, with the last 20% per ticker held out for testing."""
    df = Tables(spark, data_dir).training_set()
    return df.select("ticker", "bar_date", *FEATURES, "target_date", "target", "split")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and tickers at each pipeline stage, from stored bars to the train and test sets."""
    tables = Tables(spark, data_dir)
    return profiling.count_by_stage(tables.read("daily_bars"), tables.by_ticker)


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training list's files by column name, indexing rows in list order."""
    training_list = Tables(spark, data_dir).training_list()
    training_list.report_unread(
        f"{create_scratch_folder(spark, 'training-list')}/unread_entries"
    )
    columns = (
        "entry_id",
        "line_no",
        "row_index",
        "file_name",
        "ticker",
        "bar_date",
        *BAR_VALUES,
    )
    return training_list.stacked_bars().select(*columns)


def pooled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training list's examples 80/20 by position in the combined dataset."""
    training_list = Tables(spark, data_dir).training_list()
    columns = ("line_no", "file_name", "bar_date", "close_price", "target")
    split_examples = training_list.split_pooled(
        training_list.examples().select(*columns)
    )
    return split_examples.select("entry_id", *columns, "example_index", "split")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and label on the train split, to detect redundancy."""
    return profiling.compute_correlations(
        Tables(spark, data_dir).training_set().filter("split = 'train'")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift between the train and test periods."""
    return profiling.compute_drift(Tables(spark, data_dir).training_set())


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for all 23 features."""
    return profiling.compute_quantiles(Tables(spark, data_dir).indicators())
