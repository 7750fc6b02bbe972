"""Distributed, recursive file listing into a DataFrame.

Spark's built-in listing skips names that start with ``_`` or ``.``, and its local file system can't open
names that contain ``:``. Tickers such as ``.INX`` and ``NYSE:IBM`` produce such file names.
"""

import os
import posixpath
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from quotemill.sources.objects import resolve_filesystem
from quotemill.workspace import get_task_count

_ENTRIES_SCHEMA = "name string, is_folder boolean"
_NAMES_PER_BATCH = 10_000


def list_files(trigger_df: DataFrame, root: str) -> DataFrame:
    """List the ``name`` of every file under the URI ``root``, once per row of the batch or streaming ``trigger_df``.

    A single task lists the root folder, then its subfolders are distributed across tasks.
    """
    root_df = trigger_df.selectExpr("'' AS name", "true AS is_folder")
    top_level_df = root_df.mapInArrow(
        partial(_expand_folders, root, False), _ENTRIES_SCHEMA
    )
    partitioned_df = top_level_df.repartition(
        get_task_count(trigger_df.sparkSession), "name"
    )
    return partitioned_df.mapInArrow(
        partial(_expand_folders, root, True), _ENTRIES_SCHEMA
    ).select("name")


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through."""
    filesystem, base_path = resolve_filesystem(root)

    def walk_folder(folder: str) -> Iterator[tuple[str, bool]]:
        for base_name, is_folder in _list_entries(
            filesystem, posixpath.join(base_path, folder)
        ):
            relative_path = posixpath.join(folder, base_name)
            if is_folder and recursive:
                yield from walk_folder(relative_path)
            else:
                yield relative_path, is_folder

    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(batch.filter(~is_folder).columns, batch.schema.names)
        for folder in batch["name"].filter(is_folder).to_pylist():
            for entries in batched(walk_folder(folder), _NAMES_PER_BATCH):
                yield pa.record_batch(list(zip(*entries)), batch.schema.names)


def _list_entries(filesystem: fs.FileSystem, path: str) -> Iterator[tuple[str, bool]]:
    # Use os.scandir for local folders: Arrow fails on the first entry it can't stat or decode.
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(os.fsencode(path)) as entries:
            yield from (
                (entry.name.decode(errors="replace"), os.path.isdir(entry))
                for entry in entries
            )
    else:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(path.rstrip("/"), allow_not_found=True)
        )
        yield from (
            (entry.base_name, entry.type == fs.FileType.Directory)
            for entry in file_infos
        )
