"""Parse bar CSV files with varying layouts by header name and write them back with added columns.

The input is a DataFrame with one row per file (see ``raw_files``). Line 1 of each file is its header,
multiline fields are not supported, and malformed lines or files never fail a read.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.functions import csv_batches, names
from quotemill.functions.csv_fields import parse, render, split_fields, unquote
from quotemill.functions.sql import (
    with_sql_columns,
    finite_or_null,
    text,
    string_array_literal,
)
from quotemill.schema import (
    BAR_VALUES,
    COLUMN_TYPES,
    CSV_HEADERS,
    INDICATORS,
    OHLCV,
    RAW_HEADERS,
    build_ddl,
)
from quotemill.series import BY_FILE, SeriesSpec
from quotemill.sources.objects import Enrichment, fetch_rows, write_lines, write_texts
from quotemill.sources.raw_files import is_fetched
from quotemill.workspace import materialize, store, get_task_count, estimate_task_count

# Long files are split into chunks of this many lines, which are parsed in parallel.
CHUNK_LINES = 10_000

# A file's ``layout`` is a bitmask of the raw columns and indicators present in its header.
_LAYOUT_BITS = {
    name: 1 << index for index, name in enumerate((*RAW_HEADERS, *INDICATORS))
}
_LONG = "long"

# A transform that takes parsed bars and their series spec and returns a new DataFrame.
FileStep = Callable[[DataFrame, SeriesSpec], DataFrame]


def parse_lines(
    files: DataFrame,
    spread: bool = True,
    indicators: Sequence[str] = (),
    replaced: Sequence[str] = (),
) -> DataFrame:
    """Parse each non-empty data line into a row of typed raw columns, with nulls for missing columns.

    ``fault`` is 'bad_shape' for an unclosed quote or a wrong field count, 'bad_date' for a missing or
    invalid date, and null otherwise. ``other_names`` and ``other_fields`` hold the unknown columns
    as CSV text. All file-level columns except ``csv_text`` are passed through to every row.

    ``spread`` repartitions the text in chunks; otherwise lines stay in their file's partition.
    The given ``indicators`` are also parsed, and ``replaced`` columns are excluded from the unknown columns.
    """
    passthrough_cols = [name for name in files.columns if name != "csv_text"]
    double_cols = [
        name for name in RAW_HEADERS if COLUMN_TYPES[name] == "double"
    ] + list(indicators)
    non_double_cols = [name for name in RAW_HEADERS if name not in double_cols]
    lines, fields = _split_lines(
        files, (*RAW_HEADERS, *indicators), spread, (*indicators, *replaced)
    )
    # Parse all doubles in one array transform: per-column expressions generate code too large to compile.
    unquoted_expr = f"transform(array({', '.join(fields[name] for name in double_cols)}), field -> {unquote('field')})"
    lines = with_sql_columns(
        lines, **{name: unquote(fields[name]) for name in non_double_cols}
    )
    lines = with_sql_columns(
        lines, **{name: parse(name, COLUMN_TYPES[name]) for name in non_double_cols}
    )
    return with_sql_columns(
        lines,
        _numbers=f"transform({unquoted_expr}, field -> {parse('field', 'double')})",
    ).selectExpr(
        *passthrough_cols,
        "line_no",
        *non_double_cols,
        *(
            f"{finite_or_null(f'_numbers[{index}]')} AS {name}"
            for index, name in enumerate(double_cols)
        ),
        "layout",
        "other_names",
        "nvl2(other_names, array_join(transform(_unknown_at, n -> get(_fields, n)), ','), NULL) AS other_fields",
        """CASE WHEN _fields IS NULL OR size(_fields) != _width THEN 'bad_shape'
                WHEN bar_date IS NULL THEN 'bad_date' END AS fault""",
        "line",
    )


def parse_bars(files: DataFrame, **options) -> DataFrame:
    """Parse files with ``parse_lines`` and drop malformed rows."""
    return parse_lines(files, **options).where("fault IS NULL").drop("fault", "line")


def parse_values(
    files: DataFrame, columns: Sequence[str], spread: bool = True
) -> DataFrame:
    """Parse valid bars in Arrow batches, returning ``file_name``, ``line_no``, ``bar_date`` and ``columns``.

    Faster than ``parse_bars`` for lines with many long numbers, but a downstream window requires a shuffle.
    """
    selected_cols = ("bar_date", *columns)
    types = {
        name: "double" if COLUMN_TYPES[name] == "double" else "string"
        for name in selected_cols
    }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = csv_batches.split_lines(batch["line"].cast(pa.string()))
            values = {}
            for name, field_indices in zip(
                selected_cols,
                batch["_places"].flatten().to_numpy().reshape(-1, len(selected_cols)).T,
            ):
                raw_values = csv_batches.unquoted(
                    csv_batches.field_at(fields, field_indices)
                )
                values[name] = (
                    csv_batches.parse_doubles(raw_values)
                    if types[name] == "double"
                    else raw_values
                )
            parsed_batch = pa.record_batch(
                {"file_name": batch["file_name"], "line_no": batch["line_no"], **values}
            )
            yield parsed_batch.filter(pc.equal(fields.value_lengths(), batch["_width"]))

    lines = _extract_data_lines(files, selected_cols, spread).where(
        """NOT contains(line, '"') OR regexp_count(line, '"') % 2 = 0"""
    )
    schema = "file_name string, line_no bigint, " + ", ".join(
        map(" ".join, types.items())
    )
    parsed_df = lines.select(
        "file_name", "line_no", "line", "_places", "_width"
    ).mapInArrow(parse_batches, schema)
    parse_exprs = {
        name: parse(name, COLUMN_TYPES[name])
        for name in selected_cols
        if types[name] != "double"
    }
    return with_sql_columns(parsed_df, **parse_exprs).where("bar_date IS NOT NULL")


def describe_files(files: DataFrame, replaced: Sequence[str] = ()) -> DataFrame:
    """Return each file's name, size in bytes, header metadata (``layout``, ``other_names``) and any ``read_error``."""
    metadata_df = _with_header(_with_read_error(files), replaced)
    return metadata_df.selectExpr(
        "file_name",
        "octet_length(csv_text) AS size",
        "layout",
        "other_names",
        "read_error",
    )


def missing_columns_expr(required: Iterable[str]) -> str:
    """Build a SQL expression for the comma-separated headers of the ``required`` columns missing from a file."""
    missing_args = "".join(
        f", if({_has_column(name)}, NULL, '{CSV_HEADERS[name]}')" for name in required
    )
    return f"concat_ws(','{missing_args})"


def with_download_tags(files: DataFrame) -> DataFrame:
    """Add ``symbol`` and ``snapshot_at`` from the file name, defaulting to null and ``created_at`` respectively."""
    return with_sql_columns(
        files,
        symbol=names.download_symbol("file_name"),
        snapshot_at=f"coalesce({names.download_time('file_name')}, created_at)",
    )


def with_tagged_ticker(lines: DataFrame) -> DataFrame:
    """Override ``ticker`` with the file's ``symbol`` tag when present, and set ``mismatch`` if they differ."""
    return with_sql_columns(
        lines,
        ticker="coalesce(symbol, ticker)",
        mismatch="coalesce(ticker != symbol, false)",
    )


class BarFiles:
    """A set of CSV files, each processed as a separate series. Parsed bars include the given ``indicators``.

    ``text_bytes`` estimates the total text size. It is useful for files in storage, whose size is unknown to Spark.
    """

    # Approximate size of one block of typical lines.
    long_file_bytes = 4 << 20
    # Target amount of CSV text sorted per task.
    task_bytes = 32 << 20

    def __init__(
        self, files: DataFrame, indicators: Sequence[str] = (), text_bytes: int = 0
    ):
        self._files = files
        self._indicators = indicators
        self._text_bytes = text_bytes
        self._is_long = f"octet_length(csv_text) > {self.long_file_bytes}"
        self._segmented = replace(
            BY_FILE, segment=f"struct(bar_date, line_no DIV {BY_FILE.block_rows})"
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """File metadata from ``describe_files``, materialized once."""
        return materialize(describe_files(self._files), "files")

    @cached_property
    def series(self) -> SeriesSpec:
        """The per-file series spec, segmented for files that are too long for one task."""
        return BY_FILE.segmented_for(
            self.catalog.where(f"size > {self.long_file_bytes}"),
            self._segmented.segment,
        )

    @cached_property
    def bars(self) -> DataFrame:
        """The valid bars parsed from all files."""
        return self.apply(lambda bars, series: bars)

    def apply(self, step: FileStep, columns: Sequence[str] | None = None) -> DataFrame:
        """Apply ``step`` to the bars of all files, segmenting only the long files.

        Short files are shuffled whole, so their windows need no further shuffle. If ``columns`` is given,
        they are parsed with ``parse_values`` and the parsed rows are shuffled instead of the raw text.
        """

        def parse_short_files(files: DataFrame) -> DataFrame:
            if columns is None:
                return self._short_bars(self._dealt(files))
            return self._dealt(parse_values(files, columns, spread=False))

        self._text_bytes = (
            self._text_bytes
            or self.catalog.selectExpr("coalesce(sum(size), 0)").first()[0]
        )
        if self.series.segment is None:
            return step(parse_short_files(self._files), BY_FILE)
        short_result = step(
            parse_short_files(self._files.where(f"NOT {self._is_long}")), BY_FILE
        )
        long_files = self._files.where(self._is_long)
        long_bars = (
            self._long_bars()
            if columns is None
            else materialize(parse_values(long_files, columns), "lines")
        )
        return short_result.unionByName(step(long_bars, self._segmented))

    def write_outputs(
        self,
        step: FileStep,
        root: str,
        added_cols: Sequence[str],
        receipt: Sequence[str] = (),
        enrich: FileStep = lambda df, series: df,
        where: str = "true",
        twin_index: str | None = None,
        among: str = "true",
    ) -> DataFrame:
        """Overwrite each file's output under ``root`` with its source columns, ``added_cols`` and source line number.

        Rows are produced by ``step``, extended by ``enrich`` and filtered by ``where``. A file with no rows
        gets a header-only output so that no stale data remains; an unreadable file keeps its existing output.
        The input is read only once unless it contains long files. No window is applied after ``enrich``.
        Rows that fail the ``among`` predicate serve only as lookback context for ``enrich``.

        Returns the run report, which is also saved under ``root``. For each file it contains ``read_error``,
        ``missing_features``, the row counts produced by the step (``offered``) and written (``rows``), and
        the ``receipt`` expressions evaluated on the last row written.
        """
        header_expr = _output_header_expr(added_cols)
        line_expr = _output_line_expr(added_cols)
        path_expr = names.output_file("file_name")
        success_marker = names.SUCCESS_MARKER

        def write_files(
            files: DataFrame, df: DataFrame, enrichment: Enrichment | None
        ) -> DataFrame:
            def build_report(written_df: DataFrame) -> DataFrame:
                return describe_files(files, added_cols).join(
                    written_df, "file_name", "left"
                )

            df = with_sql_columns(df, source_line="line_no")
            filtered_line_expr = f"if({where}, {line_expr}, NULL)"
            return write_lines(
                df,
                root,
                BY_FILE,
                path_expr,
                header_expr,
                filtered_line_expr,
                receipt,
                success_marker,
                enrichment,
                build_report,
                twin_index,
                among,
            )

        flagged_files = _with_read_error(self._files).selectExpr(
            "file_name",
            f"if({self._is_long}, '', csv_text) AS csv_text",
            f"if({self._is_long}, '{_LONG}', read_error) AS read_error",
        )
        # Parsing and reporting read the same columns, so Spark reuses the exchange and shuffles only once.
        partitioned_files = with_sql_columns(
            self._dealt(flagged_files), csv_text="nvl2(read_error, '', csv_text)"
        )
        report = write_files(
            partitioned_files,
            step(self._short_bars(partitioned_files, added_cols), BY_FILE),
            lambda df: enrich(df, BY_FILE),
        )
        if not report.where(f"read_error = '{_LONG}'").isEmpty():
            long_result = step(self._long_bars(added_cols), self._segmented)
            long_report = write_files(
                self._files.where(self._is_long),
                enrich(long_result, self._segmented),
                None,
            )
            report = report.where(f"read_error IS DISTINCT FROM '{_LONG}'").unionByName(
                long_report
            )
        self.catalog = report.select(
            "file_name", "size", "layout", "other_names", "read_error"
        )

        count_exprs = {"offered": "coalesce(offered, 0)", "rows": "coalesce(lines, 0)"}
        report = with_sql_columns(
            report,
            **count_exprs,
            missing_features=f"nvl2(read_error, '', {missing_columns_expr(OHLCV)})",
        )
        empty_files = report.where("offered = 0 AND read_error IS NULL")
        write_texts(
            empty_files,
            root,
            path_expr,
            rf"concat({header_expr}, '\n')",
            ["file_name"],
            success_marker,
        )
        report = report.drop("size", "layout", "other_names", "lines")
        return store(report, f"{root}/{names.REPORTS_FOLDER}/{uuid.uuid4().hex}")

    def _dealt(self, files: DataFrame) -> DataFrame:
        return files.repartition(
            estimate_task_count(files, self._text_bytes / self.task_bytes), "file_name"
        )

    def _short_bars(
        self, partitioned_files: DataFrame, replaced: Sequence[str] = ()
    ) -> DataFrame:
        return parse_bars(
            partitioned_files,
            spread=False,
            indicators=self._indicators,
            replaced=replaced,
        )

    def _long_bars(self, replaced: Sequence[str] = ()) -> DataFrame:
        long_files = self._files.where(self._is_long)
        return materialize(
            parse_bars(long_files, indicators=self._indicators, replaced=replaced),
            "lines",
        )


def read_outputs(report: DataFrame, root: str, added_cols: Sequence[str]) -> DataFrame:
    """Read the outputs in a ``write_outputs`` report, unioned by column name and keyed by source file and line."""
    columns_ddl = build_ddl(("ticker", "bar_date", *BAR_VALUES, *added_cols))
    schema = StructType.fromDDL(f"file_name string, line_no bigint, {columns_ddl}")
    num_chunks_expr = f"int(ceil(rows / {CHUNK_LINES}))"
    parse_batch = partial(_parse_output_rows, to_arrow_schema(schema))
    return fetch_rows(
        report.where("rows > 0"),
        root,
        names.output_file("file_name"),
        num_chunks_expr,
        parse_batch,
        schema,
    )


def _parse_output_rows(schema: pa.Schema, outputs: pa.RecordBatch) -> pa.RecordBatch:
    """Parse fetched outputs into rows of file name, source line number and the other columns, matched by header."""
    for file_name, error in zip(
        outputs["file_name"].to_pylist(), outputs["read_error"].to_pylist()
    ):
        if error is not None:
            raise OSError(f"The output of {file_name} is unreadable: {error}")
    lines_by_file = pc.split_pattern(outputs["csv_text"], "\n")
    headers = csv_batches.split_lines(
        pc.ascii_rtrim(pc.list_element(lines_by_file, 0), "\r")
    )
    selected_headers = pa.array(CSV_HEADERS[name] for name in schema.names[2:])
    field_indices = np.array(
        [
            pc.index_in(
                selected_headers, csv_batches.unquoted(header.values)
            ).fill_null(-1)
            for header in headers
        ]
    )

    lines = pc.ascii_rtrim(lines_by_file.values, "\r")
    is_data = pc.binary_length(lines).to_numpy() > 0
    is_data[lines_by_file.offsets.to_numpy()[:-1]] = False
    file_indices = lines_by_file.value_parent_indices().to_numpy()[is_data]
    fields = csv_batches.split_lines(lines.filter(is_data))
    last_indices = fields.value_lengths().to_numpy() - 1
    line_no, ticker, *values = (
        csv_batches.field_at(fields, indices)
        for indices in (last_indices, *field_indices.T.take(file_indices, axis=1))
    )
    string_arrays = (
        outputs["file_name"].take(file_indices),
        line_no,
        csv_batches.unquoted(ticker),
        *values,
    )
    # These fields were written by this library, so plain casts are safe.
    return pa.record_batch(
        [column.cast(field.type) for column, field in zip(string_arrays, schema)],
        schema=schema,
    )


def _split_lines(
    files: DataFrame, columns: Sequence[str], spread: bool, replaced: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, str]]:
    """Return the data lines and a SQL expression for each column's field, which is null if the file lacks it."""
    # Use a generator (explode) so each line is split only once, however many filters reference its fields.
    lines = with_sql_columns(
        _extract_data_lines(files, columns, spread, replaced),
        _fields=f"explode(array({split_fields('line')}))",
    )
    return lines, {
        name: f"get(_fields, _places[{index}])" for index, name in enumerate(columns)
    }


def _extract_data_lines(
    files: DataFrame, columns: Sequence[str], spread: bool, replaced: Sequence[str] = ()
) -> DataFrame:
    """Explode files into non-empty data lines, with each column's field index in ``_places`` (-1 if missing)."""
    index_exprs = ", ".join(
        f"int(array_position(_names, '{CSV_HEADERS[name]}')) - 1" for name in columns
    )
    passthrough_cols = [
        *files.drop("csv_text").columns,
        "layout",
        "other_names",
        "_unknown_at",
        "_width",
        "_places",
    ]
    lines_expr = r"split(replace(csv_text, '\r\n', '\n'), '\n')"
    chunks = with_sql_columns(
        _with_header(files, replaced),
        _places=f"array({index_exprs})",
        _first="1",
        _lines=lines_expr,
    )
    if spread:
        chunk_expr = (
            f"named_struct('_first', n, '_lines', slice(_lines, n, {CHUNK_LINES}))"
        )
        chunks = chunks.selectExpr(
            *passthrough_cols,
            f"inline(transform(sequence(1, size(_lines), {CHUNK_LINES}), n -> {chunk_expr}))",
        )
        chunks = chunks.repartition(
            get_task_count(files.sparkSession), "file_name", "_first"
        )
    # A plain posexplode would add a filter for empty arrays that splits the whole text a second time.
    lines = chunks.selectExpr(
        *passthrough_cols, "_first", "posexplode_outer(_lines) AS (_offset, line)"
    )
    return with_sql_columns(lines, line_no="bigint(_first + _offset)").where(
        "line_no > 1 AND line != ''"
    )


def _has_column(name: str) -> str:
    return f"(layout & {_LAYOUT_BITS[name]} != 0)"


def _with_read_error(files: DataFrame) -> DataFrame:
    return (
        files
        if is_fetched(files)
        else with_sql_columns(files, read_error="string(NULL)")
    )


def _header_field_expr(name: str) -> str:
    """Build a column's header expression. ``source_line`` gets a numeric suffix if an upstream job already added one."""
    header = text(CSV_HEADERS[name])
    if name != "source_line":
        return header
    return (
        f"concat_ws('_', {header}, nullif(regexp_count(other_names, {header}), 0) + 1)"
    )


def _text_field_expr(name: str) -> str:
    return render(name, COLUMN_TYPES[name])


def _source_fields_expr(
    build_field_expr: Callable[[str], str], unknown_expr: str
) -> str:
    """Build a SQL expression that concatenates a field for each raw column in the file, then ``unknown_expr``."""
    return _concat_fields(
        [
            *(
                f"if({_has_column(name)}, {build_field_expr(name)}, NULL)"
                for name in RAW_HEADERS
            ),
            unknown_expr,
        ]
    )


def _concat_fields(fields: Iterable[str]) -> str:
    return f"concat_ws(',', {', '.join(fields)})"


def _output_header_expr(added_cols: Sequence[str]) -> str:
    return _concat_fields(
        [
            _source_fields_expr(_header_field_expr, "other_names"),
            *map(_header_field_expr, (*added_cols, "source_line")),
        ]
    )


def _output_line_expr(added_cols: Sequence[str]) -> str:
    """Build an output line as a struct of parts. Computed doubles are formatted in batches by the write task."""
    parts = [_source_fields_expr(_text_field_expr, "other_fields")]
    for is_double, group in groupby(
        (*added_cols, "source_line"), lambda name: COLUMN_TYPES[name] == "double"
    ):
        parts.append(
            f"array({', '.join(group)})"
            if is_double
            else _concat_fields(map(_text_field_expr, group))
        )
    return f"struct({', '.join(parts)})"


def _with_header(files: DataFrame, replaced: Sequence[str]) -> DataFrame:
    """Parse the header and add ``_names``, ``_width``, ``layout``, and the names and indices of unknown columns."""
    first_line_expr = r"regexp_extract(csv_text, r'\A\uFEFF?([^\n]*?)(?:\r?\n|\z)')"
    files = with_sql_columns(
        with_sql_columns(files, _header=first_line_expr),
        _header=f"coalesce({split_fields('_header')}, array())",
    )
    files = with_sql_columns(
        files,
        _names=f"transform(_header, field -> {unquote('field')})",
        _width="size(_header)",
    )
    raw_headers, replaced_headers = (
        string_array_literal(CSV_HEADERS[name] for name in columns)
        for columns in (RAW_HEADERS, replaced)
    )
    # If a raw header is duplicated, only its first occurrence maps to the column.
    is_known = f"""array_contains({replaced_headers}, name)
        OR array_contains({raw_headers}, name) AND array_position(_names, name) = n + 1"""
    files = with_sql_columns(
        files,
        _unknown_at=f"array_compact(transform(_names, (name, n) -> if({is_known}, NULL, n)))",
    )
    bit_exprs = [
        f"if(array_contains(_names, '{CSV_HEADERS[name]}'), {bit}, 0)"
        for name, bit in _LAYOUT_BITS.items()
    ]
    return with_sql_columns(
        files,
        layout=" + ".join(bit_exprs),
        other_names="if(size(_unknown_at) > 0, array_join(transform(_unknown_at, n -> _header[n]), ','), NULL)",
    )
