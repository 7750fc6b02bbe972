"""Command-line interface with one subcommand per job. Each returns a report, which is displayed or saved.

A command's positional parameters are its paths, and its keyword-only parameters are its options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.folder import Folder
from quotemill.forests.outside import UnusableModelError, load_estimator
from quotemill.forests.registry import ModelRegistry
from quotemill.forests.selection import retrain_and_promote
from quotemill.forests.settings import FULL_FOREST, ForestSettings
from quotemill.forests.training import NoExamplesError
from quotemill.functions.clock import timestamp, utc_now
from quotemill.functions.sql import create_small_dataframe
from quotemill.operators.cleaning import prepare_series
from quotemill.operators.examples import training_set
from quotemill.operators.history import consolidate_snapshots
from quotemill.plans import archive as archive_jobs
from quotemill.plans import files as file_jobs
from quotemill.plans import ingest as ingest_jobs
from quotemill.plans import training as training_jobs
from quotemill.plans.training import TrainingList
from quotemill.queries.catalog import QUERIES
from quotemill.schema import TABLE_SCHEMAS
from quotemill.series import BY_TICKER
from quotemill.sources.bar_csv import BarFiles
from quotemill.sources.parquet import read_table, stream_table
from quotemill.sources.raw_files import (
    is_packed_table,
    read_paths,
    read_raw_files,
    stream_raw_files,
)
from quotemill.streaming.bars import RequestIngest
from quotemill.streaming.messages import ArrivalDispatch
from quotemill.streaming.scoring import FileArrival, NotifiedScoring
from quotemill.workspace import materialize

_TREES = FULL_FOREST.trees
_MAX_DEPTH = FULL_FOREST.max_depth
_ARGUMENTS = {
    "raw": {
        "help": "a raw CSV file, a folder of them, or a raw_files table ending in .parquet"
    },
    "lake": {
        "help": "the folder that holds raw/; where it is only read, also a raw_files table"
    },
    "output": {"help": "the folder for the results"},
    "models": {"help": "the model registry's folder"},
    "model_file": {
        "help": "a pickled object with a predict method; loading it runs its code"
    },
    "feature_folder": {
        "help": "the folder that the listed feature files are named from"
    },
    "files": {"nargs": "+", "help": "bar CSV files, whatever their folders and names"},
    "state": {"help": "the stream's own folder; use the same one again to resume"},
    "bars": {"help": "a daily_bars table"},
    "archive": {"help": "a snapshot_bars table"},
    "requests": {"help": "a download_requests table"},
    "notifications": {"help": "a notifications table"},
    "training_list": {"help": "a training_list table"},
    "tables": {"help": "the folder with all of the lake's tables"},
    "bucket": {"help": "the bucket that the lake stands for"},
    "tickers": {"nargs": "+"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "the UTC time to stamp on the results (default: now)",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "take only the downloads from this UTC time on",
    },
    "every": {"help": "keep running, with a batch this often, such as '30 seconds'"},
    "trees": {"type": int, "help": "(default: %(default)s)"},
    "max_depth": {"type": int, "help": "(default: %(default)s)"},
    "pooled_split": {
        "action": "store_true",
        "help": "hold out the tail of the whole list, not of each file",
    },
}
_COMMANDS: list[Callable[..., DataFrame]] = []


class UsageError(ValueError):
    """Raised for invalid arguments, before any output is written."""


def _command(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    _COMMANDS.append(function)
    return function


@_command
def download(spark, bars, lake, tickers, *, run_time=None):
    """Ingest the last five years of bars for the given tickers as raw CSV files."""
    requested_at = run_time or utc_now()
    request_rows = [
        (request_id, ticker, requested_at)
        for request_id, ticker in enumerate(tickers, start=1)
    ]
    requests = create_small_dataframe(
        spark, request_rows, TABLE_SCHEMAS["download_requests"]
    )
    return ingest_jobs.ingest(requests, _table(spark, bars, "daily_bars"), lake)


@_command
def ingest(spark, requests, bars, lake):
    """Write a raw CSV file for every request in a table."""
    return ingest_jobs.ingest(
        _table(spark, requests, "download_requests"),
        _table(spark, bars, "daily_bars"),
        lake,
    )


@_command
def audit(spark, raw, output):
    """Audit every line of the raw files and quarantine malformed ones."""
    return file_jobs.audit_files(_load_raw_files(spark, raw, output), output)


@_command
def features(spark, raw, output, *, run_time=None):
    """Write a feature file, with the 18 indicators, for every raw file."""
    return file_jobs.build_features(
        BarFiles(_load_raw_files(spark, raw, output)), output, run_time
    )


@_command
def predict(spark, raw, models, output, *, run_time=None):
    """Write a file of next-close predictions for every raw file."""
    files = BarFiles(_load_raw_files(spark, raw, output))
    return file_jobs.score_files(
        files, _load_nonempty_registry(spark, models).newest(), output, run_time
    )


@_command
def predict_with(spark, model_file, output, files, *, run_time=None):
    """Write predictions for the given files using a model from an external library."""
    estimator = load_estimator(spark, _require_existing_path(spark, model_file))
    return file_jobs.score_files(
        BarFiles(read_paths(spark, files)), estimator, output, run_time
    )


@_command
def forecast(spark, requests, bars, models, lake, *, run_time=None):
    """Ingest, score and forecast every request in a table."""
    requests = _table(spark, requests, "download_requests")
    bars = _table(spark, bars, "daily_bars")
    return file_jobs.forecast_requests(
        requests, bars, _load_nonempty_registry(spark, models).newest(), lake, run_time
    )


@_command
def train(
    spark,
    training_list,
    lake,
    models,
    *,
    trees=_TREES,
    max_depth=_MAX_DEPTH,
    pooled_split=False,
):
    """Train a forest on the listed files and publish it, with its reports."""
    manifest = TrainingList.of_raw_files(
        _table(spark, training_list, "training_list"),
        _require_existing_path(spark, lake),
    )
    registry = ModelRegistry(spark, models)
    settings = ForestSettings(trees, max_depth)
    return training_jobs.train_from_list(
        manifest, f"{models}/features", registry, settings, pooled_split
    ).metrics


@_command
def train_features(
    spark,
    training_list,
    feature_folder,
    models,
    *,
    trees=_TREES,
    max_depth=_MAX_DEPTH,
    pooled_split=False,
):
    """Train and publish a forest on precomputed feature files, using their values as is."""
    entries = _table(spark, training_list, "training_list")
    manifest = TrainingList.of_feature_files(
        entries, _require_existing_path(spark, feature_folder)
    )
    registry = ModelRegistry(spark, models)
    settings = ForestSettings(trees, max_depth)
    return training_jobs.train_from_features(
        manifest, registry, settings, pooled_split
    ).metrics


@_command
def bootstrap(
    spark, training_list, lake, models, output, *, trees=_TREES, max_depth=_MAX_DEPTH
):
    """Score all raw files, first training a forest if none is published."""
    manifest = TrainingList.of_raw_files(
        _table(spark, training_list, "training_list"), lake
    )
    files = BarFiles(
        _load_raw_files(spark, lake if is_packed_table(lake) else f"{lake}/raw", output)
    )
    registry = ModelRegistry(spark, models)
    settings = ForestSettings(trees, max_depth)
    report, _ = training_jobs.bootstrap(manifest, files, registry, output, settings)
    return report


@_command
def retrain(spark, bars, models, *, trees=_TREES, max_depth=_MAX_DEPTH):
    """Train a new forest and publish it if it outperforms the current model."""
    examples = materialize(
        training_set(*prepare_series(_table(spark, bars, "daily_bars"))), "examples"
    )
    return retrain_and_promote(
        examples, ModelRegistry(spark, models), ForestSettings(trees, max_depth)
    )


@_command
def rescore(spark, archive, models, output, *, run_time=None):
    """Score the snapshots that the current model hasn't scored yet."""
    predictions = archive_jobs.PredictionArchive(spark, output)
    predictions.rescore(
        _table(spark, archive, "snapshot_bars"),
        _load_nonempty_registry(spark, models).newest(),
        run_time,
    )
    return predictions.summary()


@_command
def upsert_history(spark, raw, output):
    """Upsert raw files into a history table and count the bars by outcome."""
    merged = archive_jobs.HistoryTable(spark, output).merge_files(
        _load_raw_files(spark, raw, output)
    )
    return merged.groupBy("outcome").count()


@_command
def refresh_features(spark, archive, output, *, since=None):
    """Refresh a feature table from the archive and count the rewritten rows."""
    snapshots = _table(spark, archive, "snapshot_bars")
    recent_snapshots = (
        snapshots.filter(f"snapshot_at >= {timestamp(since)}") if since else snapshots
    )
    feature_table = archive_jobs.FeatureTable(
        spark, output, BY_TICKER.sized_for(snapshots)
    )
    return (
        feature_table.refresh(consolidate_snapshots(recent_snapshots))
        .groupBy("ticker")
        .count()
    )


@_command
def serve_requests(spark, requests, bars, lake, state, *, every=None):
    """Write raw files as download requests arrive."""
    job = RequestIngest(spark, state, _table(spark, bars, "daily_bars"), lake)
    return job.run(_read_stream(spark, requests, "download_requests"), every)


@_command
def watch(spark, raw, models, output, state, *, every=None):
    """Score raw files as they arrive."""
    job = FileArrival(spark, state, _load_nonempty_registry(spark, models), output)
    job.start(
        stream_raw_files(spark, _require_existing_path(spark, raw)), every
    ).awaitTermination()
    return job.forecasts()


@_command
def dispatch(spark, notifications, state, *, every=None):
    """Turn storage notifications into a work list."""
    return ArrivalDispatch(spark, state).run(
        _read_stream(spark, notifications, "notifications"), every
    )


@_command
def score_notified(
    spark, notifications, bucket, lake, models, output, state, *, every=None
):
    """Score each object referenced by a storage notification."""
    job = NotifiedScoring(
        spark,
        state,
        _load_nonempty_registry(spark, models),
        bucket,
        _require_existing_path(spark, lake),
        output,
    )
    return job.run(_read_stream(spark, notifications, "notifications"), every)


@_command
def query(spark, name, tables):
    """Run one of the predefined queries."""
    return QUERIES[name](spark, _require_existing_path(spark, tables))


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    report_path = args.pop("report")
    if empty_args := [name for name, value in args.items() if value == ""]:
        parser.error(f"{', '.join(empty_args)} must not be empty.")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"quotemill {command.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        report = command(spark, **args)
    except (UsageError, NoExamplesError, UnusableModelError) as error:
        parser.error(str(error))
    if report_path:
        report.write.parquet(report_path)
    else:
        report.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Price-series analytics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        summary = function.__doc__
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_ARGUMENTS[name],
                )
            else:
                subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.add_argument(
            "--report",
            help="save the report as this new Parquet table instead of showing its start",
        )
    return parser


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not Folder(spark, path).exists():
        raise UsageError(f"{path} doesn't exist.")
    return path


def _table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return read_table(spark, _require_existing_path(spark, path), table_name)


def _read_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return stream_table(spark, _require_existing_path(spark, path), table_name)


def _load_raw_files(spark: SparkSession, raw: str, output: str) -> DataFrame:
    if f"{Folder(spark, output).uri}/".startswith(
        f"{Folder(spark, _require_existing_path(spark, raw)).uri}/"
    ):
        raise UsageError(
            "The output must not lie inside the input, or the next run would read it."
        )
    return read_raw_files(spark, raw)


def _load_nonempty_registry(spark: SparkSession, models: str) -> ModelRegistry:
    registry = ModelRegistry(spark, models)
    if not registry.newest().models:
        raise UsageError(f"{models} holds no model.")
    return registry
