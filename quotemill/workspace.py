"""Cluster resource helpers: scratch space in the shared checkpoint folder, and task parallelism."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotemill.folder import ScratchFolder

# Target compressed input size per sort or aggregation task. It expands 10-30x in memory.
TASK_INPUT_BYTES = 8 << 20
# Cap on size-based shuffle partition counts. Only the session configuration can push the count higher.
_MAX_SIZED_TASKS = 20_000
# Spark's default estimate for a relation of unknown size is above this threshold.
_UNKNOWN_BYTES = 1 << 55

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors. It is kept until its scope or the application ends."""
    folder = ScratchFolder(spark, _get_shared_folder(spark), purpose)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the scratch folders created inside the block on exit. No DataFrame may read them afterwards."""
    folders: list[ScratchFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.release()


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Keep the scratch folders created inside the block until the application ends, ignoring any enclosing scope."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once into a scratch table, which survives executor loss, and read it back."""
    return store(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows", partition_by
    )


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    # These tables are mostly computed doubles, for which dictionary encoding only adds overhead.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, partitionBy=list(partition_by)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_task_count(spark: SparkSession) -> int:
    """Return the session's configured shuffle partition count, with a minimum of one task per core.

    Use this for compute-heavy work on small inputs, which adaptive query execution would otherwise
    coalesce into a few tasks based on size.
    """
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *(int(spark.conf.get(key, None) or 0) for key in config_keys),
    )


def estimate_task_count(rows: DataFrame, min_tasks: float = 0) -> int:
    """Return a multiple of ``get_task_count`` large enough for each partition of ``rows`` to fit in memory.

    The estimate uses the size statistics of the largest source table and doesn't scan any data.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    parallelism = get_task_count(rows.sparkSession)
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    required_tasks = max(
        1,
        min_tasks,
        *(size / TASK_INPUT_BYTES for size in sizes if size < _UNKNOWN_BYTES),
    )
    return parallelism * ceil(min(required_tasks, _MAX_SIZED_TASKS) / parallelism)


def run_concurrently(
    spark: SparkSession, work: Callable, items: Iterable, at_once: int
) -> list:
    """Run the Spark jobs of ``work(item)`` for up to ``at_once`` items at a time. Return results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()
