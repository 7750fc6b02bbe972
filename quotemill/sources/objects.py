"""Read and write named data lake objects directly from Spark tasks.

Spark's file sinks generate their own file names and commit directories sequentially in one process.
The lake needs exact names and millions of small, individually replaceable outputs, so tasks write
through Arrow file systems (local or mounted, HDFS, S3, GCS, Azure). Each object is published atomically
by moving a temporary file, and writes are idempotent, so task retries and reruns are safe.

Passing a scratch folder as ``twin_index`` deduplicates identical objects on file systems that support
hard links. Replacing a linked object doesn't affect its duplicates, but editing it in place does.
"""

import errno
import filecmp
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from pathlib import Path
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quotemill.folder import Folder
from quotemill.functions.csv_batches import join_fields
from quotemill.functions.sql import with_sql_columns
from quotemill.series import SeriesSpec
from quotemill.workspace import materialize, get_task_count

NOT_FOUND = "not_found"

# A transformation that adds columns while preserving partitioning and row order.
Enrichment = Callable[[DataFrame], DataFrame]

# Reads reject path segments that could escape the root; writes also avoid those that Spark would hide or reject.
_UNREADABLE_PART = re.compile(r"\A\.{0,2}\Z|[\x00/\\]")
_UNWRITABLE_PART = re.compile(rf"{_UNREADABLE_PART.pattern}|\A[._]|[\x01-\x1f:]")
_MAX_PART_BYTES = 240
_MAX_NAME_BYTES = 800
# Keep batches small: a worker holds several copies while serializing one, and doesn't release that memory.
_FETCH_BATCH_BYTES = 1 << 20
_FETCH_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "created_at": pa.timestamp("us"),
        "csv_text": pa.string(),
        "read_error": pa.string(),
    }
)
# Spark's size limit for a single value.
_MAX_TEXT_BYTES = 2_000_000_000


def sanitize_object_name(name: str) -> str:
    """Return a safe path for an object, relative to its root. Safe names are returned unchanged."""
    parts = name.split("/")
    if len(name.encode()) > _MAX_NAME_BYTES and len(parts) > 3:
        parts[1:-1] = ["/".join(parts[1:-1])]
    return "/".join(map(_sanitize_path_part, parts))


def write_lines(
    rows: DataFrame,
    root: str,
    series: SeriesSpec,
    name: str,
    header: str,
    line: str,
    receipt: Sequence[str] = (),
    marker: str | None = None,
    enrich: Enrichment | None = None,
    report: Callable[[DataFrame], DataFrame] = lambda receipts: receipts,
    twin_index: str | None = None,
    predicate: str = "true",
) -> DataFrame:
    """Write each series as one text object; ``name``, ``header`` and ``line`` are SQL expressions.

    Lines are streamed in order, so an object doesn't have to fit in memory. Returns one write receipt
    per object: its keys, its input row count (``offered``), the ``receipt`` expressions evaluated on its
    last row, and the number of ``lines`` written. Null lines are skipped. If ``marker`` is set, an empty
    file with that name is created next to each completed object. ``line`` must evaluate to a string or
    to a struct for ``join_fields``.

    ``enrich`` adds columns after partitioning and sorting. Spark loses partitioning information after
    a Python function, so applying one earlier would cost a second shuffle. ``report`` transforms the
    receipts into the result within the same query, so it can also reuse that shuffle.
    Rows that don't match ``predicate`` are visible to ``enrich``, but aren't written or counted.
    """
    if enrich is None:
        # Render before the shuffle, so the task writing a very large object only has to copy text.
        rows = with_sql_columns(rows, _line=line)
        line = "_line"
        if _has_fields(rows):
            rows = rows.withColumn(
                "_line",
                F.arrow_udf(lambda lines: join_fields(lines), "string")("_line"),
            )
    numbered_df = with_sql_columns(
        rows,
        _no=f"count_if({predicate}) {series.so_far()}",
        offered=f"count_if({predicate}) {series.whole()}",
    )
    sorted_df = numbered_df.sortWithinPartitions(*series.identity)
    lines_df = with_sql_columns(
        enrich(sorted_df) if enrich else sorted_df, _line=line
    ).where(predicate)
    text_expr, field_exprs = (
        ("NULL", ["_line AS _fields"]) if _has_fields(lines_df) else ("_line", [])
    )
    chunks_df = lines_df.selectExpr(
        f"if(_no = 1, {name}, NULL) AS _opens",
        rf"concat_ws('\n', if(_no = 1, {header}, NULL), {text_expr}, '') AS _text",
        *field_exprs,
        "_no = offered AS _closes",
        *series.keys,
        "offered",
        *receipt,
        "bigint(_line IS NOT NULL) AS lines",
    )
    return materialize(
        report(_write_pieces(chunks_df, root, marker, twin_index)), "receipts"
    )


def write_texts(
    objects_df: DataFrame,
    root: str,
    name: str,
    text: str,
    receipt: Sequence[str],
    marker: str | None = None,
    twin_index: str | None = None,
) -> DataFrame:
    """Write each row as one object, and return the ``receipt`` expressions for the rows written."""
    chunks_df = objects_df.selectExpr(
        f"{name} AS _opens",
        f"{text} AS _text",
        "true AS _closes",
        *receipt,
        "0L AS lines",
    )
    return materialize(
        _write_pieces(chunks_df, root, marker, twin_index).drop("lines"), "receipts"
    )


def fetch_texts(
    files_df: DataFrame, root: str, name: str = "file_name", parts: str = "1"
) -> DataFrame:
    """Read the object identified by each row's ``name`` expression, without listing directories.

    Returns ``file_name``, ``created_at``, ``csv_text`` and ``read_error``. Missing or unreadable objects
    have empty text and a ``read_error`` (``NOT_FOUND`` if missing). An object can be split into several
    ``parts``, each of which repeats the header line.
    """
    schema = from_arrow_schema(_FETCH_SCHEMA, prefer_timestamp_ntz=True)
    return fetch_rows(files_df, root, name, parts, lambda batch: batch, schema)


def fetch_rows(
    files_df: DataFrame,
    root: str,
    name: str,
    parts: str,
    parse_batch: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Read objects as in ``fetch_texts``, applying ``parse_batch`` to each batch within the same task."""
    spark = files_df.sparkSession
    splits_df = files_df.selectExpr("file_name", f"{name} AS name", f"{parts} AS parts")
    splits_df = with_sql_columns(
        splits_df, part="explode(sequence(1, parts))"
    ).repartition(get_task_count(spark), "name", "part")
    fetch = partial(_fetch_task, Folder(spark, root).uri)
    return splits_df.mapInArrow(
        lambda batches: (
            parse_batch(batch) for batch in fetch(batches) if batch.num_rows
        ),
        schema,
    )


def _write_pieces(
    pieces: DataFrame, root: str, marker: str | None, twin_index: str | None
) -> DataFrame:
    """Write ordered text chunks to objects and return one receipt per object.

    Each row of ``pieces`` holds a chunk in ``_text`` and its line count in ``lines``. An object's first
    chunk has the object name in ``_opens``, and its last has ``_closes`` set. If present, ``_fields``
    is rendered as a line after the text.
    """
    task = partial(
        _write_task,
        Folder(pieces.sparkSession, root).uri,
        marker,
        twin_index=twin_index,
    )
    receipt_schema = pieces.drop("_opens", "_text", "_fields", "_closes").schema
    return pieces.mapInArrow(
        lambda batches: task(map(_render_pieces, batches)), receipt_schema
    )


def _has_fields(df: DataFrame) -> bool:
    return isinstance(df.schema["_line"].dataType, StructType)


def _render_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    if "_fields" not in pieces.column_names:
        return pieces
    prefix = pieces["_text"].cast(pa.string())
    text = pc.coalesce(
        pc.binary_join_element_wise(prefix, join_fields(pieces["_fields"]), "\n", ""),
        prefix,
    )
    return pieces.drop_columns(["_text", "_fields"]).append_column("_text", text)


def _write_task(
    root: str,
    marker: str | None,
    batches: Iterator[pa.RecordBatch],
    twin_index: str | None = None,
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    can_link = twin_index and all(uri.startswith("file:") for uri in (root, twin_index))
    index_dir = Path(resolve_filesystem(twin_index)[1]) if can_link else None
    for batch in batches:
        starts = sorted(
            {0, *pc.indices_nonzero(batch["_opens"].is_valid()).to_pylist()}
        )
        line_counts = []
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            if batch["_opens"][start].is_valid:
                target = posixpath.join(
                    base_path, sanitize_object_name(batch["_opens"][start].as_py())
                )
                folder = posixpath.dirname(target)
                temp_path = f"{folder}/_temporary-{uuid.uuid4().hex}"
                filesystem.create_dir(folder)
                stream = filesystem.open_output_stream(temp_path, compression=None)
                line_count = 0
                digest = xxhash.xxh3_128()
            data = b"".join(
                batch["_text"][start:end]
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            stream.write(data)
            digest.update(data)
            line_count += pc.sum(batch["lines"][start:end]).as_py()
            if batch["_closes"][end - 1].as_py():
                line_counts.append(line_count)
                stream.close()
                filesystem.move(temp_path, target)
                if index_dir:
                    _link_to_duplicate(
                        Path(target), index_dir / digest.hexdigest(), Path(temp_path)
                    )
                if marker:
                    filesystem.open_output_stream(f"{folder}/{marker}").close()
        receipts = batch.drop_columns(["_opens", "_text", "_closes", "lines"]).filter(
            batch["_closes"]
        )
        yield receipts.append_column("lines", pa.array(line_counts, pa.int64()))


def _link_to_duplicate(target: Path, index_entry: Path, temp_path: Path) -> None:
    """Hard-link ``target`` to the duplicate recorded in ``index_entry``; if that fails, record ``target`` there."""
    with suppress(OSError):
        try:
            temp_path.hardlink_to(index_entry.read_text(encoding="utf-8"))
            if filecmp.cmp(temp_path, target, shallow=False):
                temp_path.replace(target)
                return
        finally:
            temp_path.unlink(missing_ok=True)
    index_entry.with_name(temp_path.name).write_text(str(target), encoding="utf-8")
    index_entry.with_name(temp_path.name).replace(index_entry)


def _fetch_task(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    records, buffered_size = [], 0
    for batch in batches:
        for file_name, name, parts, part in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            # Try the original name first if it is safe to read, since other writers may not sanitize names.
            candidates = [name] * (
                not any(map(_UNREADABLE_PART.search, name.split("/")))
            ) + [sanitize_object_name(name)]
            result = _read_first_available(
                filesystem,
                [posixpath.join(base_path, path) for path in candidates],
                part,
                parts,
            )
            records.append({"file_name": file_name, **result})
            buffered_size += len(result["csv_text"])
            if buffered_size > _FETCH_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _FETCH_SCHEMA)
                records, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(records, _FETCH_SCHEMA)


def _read_first_available(
    filesystem: fs.FileSystem, paths: Sequence[str], part: int, parts: int
) -> dict:
    """Return the text and modification time of the first readable path, or a ``read_error`` if there is none."""
    error = NOT_FOUND
    for path in paths:
        try:
            file_info = filesystem.get_file_info(path)
            if file_info.is_file and file_info.size <= parts * _MAX_TEXT_BYTES:
                text = _read_part(filesystem, path, part, parts).decode(
                    errors="replace"
                )
                return {"csv_text": text, "created_at": file_info.mtime}
            error = {
                fs.FileType.File: "too_large",
                fs.FileType.Unknown: "not_a_file",
            }.get(file_info.type, error)
        except OSError as exc:
            error = error if exc.errno == errno.ENAMETOOLONG else str(exc)
    return {"csv_text": "", "read_error": error}


def _read_part(filesystem: fs.FileSystem, path: str, part: int, parts: int) -> bytes:
    """Read the header line and the lines that start within the byte range of split ``part`` of ``parts``."""
    with filesystem.open_input_file(path) as file, io.BufferedReader(file) as reader:

        def find_split_end(split: int) -> int:
            return reader.seek(file.size() * split // parts) + len(reader.readline())

        header = reader.readline()
        start = find_split_end(part - 1)
        end = find_split_end(part)
        return header + file.read_at(end - start, start)


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop URI to an Arrow file system and a path within it."""
    location = urlsplit(quote(root, safe="/:@"))
    return fs.FileSystem.from_uri(
        location._replace(scheme=location.scheme.replace("s3a", "s3")).geturl()
    )


def _sanitize_path_part(part: str) -> str:
    if len(part.encode()) <= _MAX_PART_BYTES and not _UNWRITABLE_PART.search(part):
        return part
    # Preserve the suffix, since it determines whether an object triggers scoring.
    suffix = next(filter(part.endswith, (".csv", "_output", "")))
    slug = re.sub("[^A-Za-z0-9]", "-", part.removesuffix(suffix)[:40])
    return f"{slug}~{hashlib.sha256(part.encode()).hexdigest()[:32]}{suffix}"
