"""Train models from a manually maintained, ordered file list that may contain duplicates.

Each file is parsed and labelled once; only the resulting rows are replicated for duplicate entries.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import cached_property
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.forests.registry import ModelRegistry
from quotemill.forests.selection import top_importances
from quotemill.forests.settings import FULL_FOREST, ForestSettings
from quotemill.forests.training import fit_forest
from quotemill.functions import names
from quotemill.functions.sql import all_not_null, with_sql_columns
from quotemill.operators import evaluation
from quotemill.operators.examples import (
    TEST_FRACTION,
    held_out_count,
    labelled_rows,
    with_split,
    with_target,
)
from quotemill.operators.joins import fan_out_join
from quotemill.operators.ordering import quantile_bucket_expr, with_cumulative_offset
from quotemill.plans.files import build_features, score_files
from quotemill.schema import FEATURES, INDICATORS, OHLCV
from quotemill.series import SeriesSpec
from quotemill.sources.bar_csv import BarFiles, missing_columns_expr, read_outputs
from quotemill.sources.objects import NOT_FOUND, fetch_texts
from quotemill.sources.raw_files import fetch_files
from quotemill.workspace import materialize, store

log = logging.getLogger(__name__)

EXAMPLE_KEYS = ("entry_id", "line_no")

# Maximum number of entries per file for which its rows are replicated within a single task.
_SMALL_LISTING_THRESHOLD = 8


class TrainingList:
    """Training inputs: ``entries`` has an ``entry_id`` (sort key) and a ``file_name``; ``files`` holds the files found."""

    def __init__(self, entries: DataFrame, files: BarFiles):
        self.entries = entries.select("entry_id", "file_name")
        self.files = files

    @classmethod
    def of_raw_files(cls, entries: DataFrame, lake: str) -> "TrainingList":
        """Build a list from raw CSV files under ``lake``. Entries without a raw CSV file name are not fetched."""
        return cls(
            entries,
            BarFiles(fetch_files(entries.filter(names.is_raw_csv("file_name")), lake)),
        )

    @classmethod
    def of_feature_files(cls, entries: DataFrame, root: str) -> "TrainingList":
        """Build a list from feature files under ``root``. Raw file names resolve to their derived feature files."""
        feature_file_expr = f"if({names.is_raw_csv('file_name')}, {names.output_file('file_name')}, file_name)"
        files = fetch_texts(
            entries.select("file_name").distinct(), root, feature_file_expr
        )
        return cls(entries, BarFiles(materialize(files, "features"), INDICATORS))

    def report_unread(self, path: str) -> DataFrame:
        """Write entries whose file is missing or unreadable to a new table, with the failure ``reason``."""
        read_results = self.files.catalog.selectExpr(
            "file_name", "coalesce(read_error, '') AS reason"
        )
        unread = self.entries.join(read_results, "file_name", "left").fillna(
            NOT_FOUND, "reason"
        )
        unread = store(unread.filter("reason != ''"), path)
        if count := unread.count():
            log.warning(
                "%d listed files weren't found or can't be read; see %s.", count, path
            )
        return unread

    def columns_among(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of ``columns`` present in at least one file."""
        presence_flags = self.files.catalog.selectExpr(
            *(f"any({missing_columns_expr([name])} = '')" for name in columns)
        )
        return list(compress(columns, presence_flags.first()))

    def stacked_bars(self) -> DataFrame:
        """Union the bars of all entries by column name and add a global ``row_index``."""
        series = self.files.series
        by_line = replace(
            series,
            order=("line_no",),
            segment=series.segment and f"line_no DIV {series.block_rows}",
        )
        return self._stack(self.files.bars, by_line, "row_index")[0]

    def examples(self) -> DataFrame:
        """Return the labelled, complete rows of each distinct file."""
        return self.files.apply(labelled_rows)

    def split_pooled(
        self, examples: DataFrame, test_fraction: float = TEST_FRACTION
    ) -> DataFrame:
        """Join entries to their examples and hold out the last ``test_fraction`` of the combined dataset."""
        combined, total_rows = self._stack(examples, self.files.series, "example_index")
        test_start_expr = (
            f"{total_rows}L - {held_out_count(f'{total_rows}L', test_fraction)}"
        )
        indexed = with_sql_columns(
            combined, test_index=f"example_index - ({test_start_expr})"
        )
        return with_sql_columns(indexed, split="if(test_index < 0, 'train', 'test')")

    def split_each(
        self, examples: DataFrame, test_fraction: float = TEST_FRACTION
    ) -> DataFrame:
        """Join entries to their examples and hold out the last ``test_fraction`` of each entry."""
        # The split leaves the examples partitioned by file, so only the entries are shuffled.
        return self._copied(
            with_split(examples, self.files.series, test_fraction),
            self.entries.hint("shuffle_hash"),
        )

    @cached_property
    def _has_much_listed_file(self) -> bool:
        return (
            not self.entries.groupBy("file_name")
            .count()
            .filter(f"count > {_SMALL_LISTING_THRESHOLD}")
            .isEmpty()
        )

    def _copied(self, df: DataFrame, entries: DataFrame) -> DataFrame:
        """Join entries to their file's rows. The fan-out join adds shuffles, so it is only used for skewed lists."""
        if self._has_much_listed_file:
            return fan_out_join(df, entries, ["file_name"], "entry_id")
        return entries.join(df, "file_name")

    def _stack(
        self, df: DataFrame, series: SeriesSpec, index_column: str
    ) -> tuple[DataFrame, int]:
        """Return all entries' rows with a zero-based index, and the row count. Sorts only the entries, not their rows."""
        df = materialize(series.running_total(df, "_row", "_rows"), "rows")
        entry_sizes = self.entries.join(
            df.filter("_row = 1").select("file_name", "_rows"), "file_name"
        )
        entry_offsets, total_rows = with_cumulative_offset(
            entry_sizes,
            ["entry_id"],
            "_start",
            "_rows",
            quantile_bucket_expr(self.entries, "entry_id"),
        )
        # Materialize the entries so that Spark has size statistics and can broadcast them.
        combined = self._copied(df, materialize(entry_offsets.drop("_rows"), "entries"))
        return (
            with_sql_columns(combined, **{index_column: "_start + _row - 1"}).drop(
                "_start", "_row", "_rows"
            ),
            total_rows,
        )


class TrainingRun(NamedTuple):
    """Training results: published model ID, metrics per split, scored examples and errors on the last test examples."""

    model_id: int
    metrics: DataFrame
    examples: DataFrame
    last_errors: DataFrame


def train_from_list(
    training_list: TrainingList,
    feature_folder: str,
    registry: ModelRegistry,
    settings: ForestSettings = FULL_FOREST,
    pooled_split: bool = False,
    run_time: datetime | None = None,
) -> TrainingRun:
    """Write feature CSVs for the listed raw files, train a forest on them and publish it.

    The tables ``metrics``, ``importances``, ``residuals`` (by test index), ``last_errors`` (one per
    holdout set) and ``unread_entries`` are written to ``reports/{model_id}`` under the registry path.
    """
    feature_rows = read_outputs(
        build_features(training_list.files, feature_folder, run_time),
        feature_folder,
        INDICATORS,
    )
    features = [*training_list.columns_among(OHLCV), *INDICATORS]
    return _train(
        training_list,
        with_target(feature_rows, training_list.files.series),
        features,
        registry,
        settings,
        pooled_split,
    )


def train_from_features(
    training_list: TrainingList,
    registry: ModelRegistry,
    settings: ForestSettings = FULL_FOREST,
    pooled_split: bool = False,
) -> TrainingRun:
    """Train like ``train_from_list``, using the precomputed features of a list built by ``of_feature_files``."""
    labelled = training_list.files.apply(with_target, FEATURES)
    return _train(
        training_list,
        labelled,
        training_list.columns_among(FEATURES),
        registry,
        settings,
        pooled_split,
    )


def bootstrap(
    training_list: TrainingList,
    files: BarFiles,
    registry: ModelRegistry,
    output_folder: str,
    settings: ForestSettings = FULL_FOREST,
    run_time: datetime | None = None,
) -> tuple[DataFrame, TrainingRun | None]:
    """Score ``files``, first training and publishing a forest if the registry is empty.

    Returns the scoring report and the training run (None if training was skipped). Feature files are
    written to ``{output_folder}/features``.
    """
    run = None
    if not registry.newest().models:
        run = train_from_list(
            training_list,
            f"{output_folder}/features",
            registry,
            settings,
            run_time=run_time,
        )
    return score_files(files, registry.newest(), output_folder, run_time), run


def _train(
    training_list: TrainingList,
    labelled: DataFrame,
    features: Sequence[str],
    registry: ModelRegistry,
    settings: ForestSettings,
    pooled_split: bool,
) -> TrainingRun:
    valid_rows = labelled.filter(all_not_null((*features, "target")))
    split_fn = training_list.split_pooled if pooled_split else training_list.split_each
    examples = materialize(
        split_fn(
            valid_rows.select("file_name", "line_no", "bar_date", *features, "target")
        ),
        "examples",
    )
    forest = fit_forest(
        examples.filter("split = 'train'"), settings, features, identity=EXAMPLE_KEYS
    )
    model_id = registry.publish(forest)

    reports_path = f"{registry.path}/reports/{model_id}"
    scored = evaluation.with_residuals(forest.predict(examples))
    training_list.report_unread(f"{reports_path}/unread_entries")
    top_importances(examples.sparkSession, forest).write.parquet(
        f"{reports_path}/importances"
    )
    report_columns = (
        *EXAMPLE_KEYS,
        "file_name",
        "bar_date",
        "test_index",
        "actual",
        "predicted",
        "residual",
    )
    residuals = store(
        scored.filter("split = 'test'").select(*report_columns),
        f"{reports_path}/residuals",
    )
    last_residuals = SeriesSpec(
        () if pooled_split else ("entry_id",), ("test_index",)
    ).latest(residuals)
    last_errors = store(
        last_residuals.selectExpr(*report_columns, "abs(residual) AS last_error"),
        f"{reports_path}/last_errors",
    )
    metrics = with_sql_columns(
        evaluation.metrics(scored),
        trees=str(settings.trees),
        max_depth=str(settings.max_depth),
    )
    return TrainingRun(
        model_id, store(metrics, f"{reports_path}/metrics"), scored, last_errors
    )
