"""Ingest requested tickers from the provider's daily bars table."""

from datetime import date

from pyspark.sql import DataFrame

from quotemill.functions import names
from quotemill.functions.csv_fields import render
from quotemill.functions.sql import with_sql_columns, aggregate_by
from quotemill.operators.cleaning import clean_bars
from quotemill.operators.joins import fan_out_join
from quotemill.schema import BAR_VALUES, COLUMN_TYPES, RAW_HEADERS
from quotemill.sources.objects import write_texts
from quotemill.sources.parquet import semi_join

HISTORY_MONTHS = 60
LANDED_FILES_SCHEMA = (
    "file_name string, ticker string, bars bigint, first_date date, last_date date"
)


def get_price_history(
    bars: DataFrame, requests: DataFrame, as_of: date, months: int = HISTORY_MONTHS
) -> DataFrame:
    """Return each requested ticker's bars for the ``months`` months ending on ``as_of``."""
    return _get_requested_bars(
        bars.filter(_date_range_predicate(f"DATE '{as_of.isoformat()}'", months)),
        requests,
    )


def ingest(
    requests: DataFrame,
    bars: DataFrame,
    lake: str,
    months: int = HISTORY_MONTHS,
    twin_index: str | None = None,
) -> DataFrame:
    """Land each request's price history as a CSV file under ``lake`` and return the outcome of each request."""
    requests = with_file_names(requests)
    return build_outcome_report(
        requests, land_files(requests, bars, lake, months, twin_index)
    ).drop("requested_at")


def with_file_names(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` and add the destination ``file_name``."""
    return with_sql_columns(
        requests.dropDuplicates(["request_id"]),
        file_name=names.download_name("ticker", "requested_at"),
    )


def build_outcome_report(requests: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Join requests to landed file metadata on ``file_name`` and mark each as 'success' or 'not_found'."""
    return requests.join(landed_files.drop("ticker"), "file_name", "left").selectExpr(
        "request_id",
        "ticker",
        "requested_at",
        "nvl2(bars, 'success', 'not_found') AS status",
        "nvl2(bars, file_name, NULL) AS file_name",
        "coalesce(bars, 0) AS bars",
        "first_date",
        "last_date",
    )


def land_files(
    requests: DataFrame,
    bars: DataFrame,
    lake: str,
    months: int = HISTORY_MONTHS,
    twin_index: str | None = None,
) -> DataFrame:
    """Write each request's bars, if any, to its ``file_name`` and return one ``LANDED_FILES_SCHEMA`` row per file.

    Requests for the same symbol and date share the same bars (at most one per day in the ``months`` window).
    These are aggregated and serialized once, then fanned out, so repeated requests only cost extra writes.
    """
    download_keys = ["symbol", "as_of"]
    files = requests.selectExpr(
        "file_name",
        "ticker",
        f"{names.provider_symbol('ticker')} AS symbol",
        "date(requested_at) AS as_of",
    ).distinct()
    years_expr = f"explode(sequence(year(add_months(as_of, -{months:d})), year(as_of)))"
    download_years = with_sql_columns(
        files.select(*download_keys).distinct(), year=years_expr
    )
    fields_sql = ", ".join(
        render(name, COLUMN_TYPES[name]) for name in ("bar_date", *BAR_VALUES)
    )
    csv_lines = _get_requested_bars(bars, requests).selectExpr(
        "ticker AS symbol",
        "year(bar_date) AS year",
        "bar_date",
        "capital_gains",
        f"concat_ws(',', {fields_sql}) AS line",
    )
    histories = aggregate_by(
        download_years.join(csv_lines, ["symbol", "year"]).filter(
            _date_range_predicate("as_of", months)
        ),
        download_keys,
        bars="count(*)",
        first_date="min(bar_date)",
        last_date="max(bar_date)",
        is_fund="count(capital_gains) > 0",
        lines="sort_array(collect_list(struct(bar_date, line))).line",
    )
    metadata_columns = ("file_name", "ticker", "bars", "first_date", "last_date")
    output_files = fan_out_join(histories, files, download_keys, "file_name")
    return write_texts(
        output_files,
        lake,
        "file_name",
        _csv_text_expr(),
        metadata_columns,
        twin_index=twin_index,
    )


def _csv_text_expr() -> str:
    fund_header = ",".join(RAW_HEADERS.values())
    non_fund_header = ",".join(
        header for name, header in RAW_HEADERS.items() if name != "capital_gains"
    )
    # Each line ends with the capital gains field. If it is empty for the whole file, the ticker replaces it.
    line_suffix = rf"concat(if(is_fund, ',', ''), {render('ticker', 'string')}, '\n')"
    return rf"concat(if(is_fund, '{fund_header}', '{non_fund_header}'), '\n', array_join(lines, {line_suffix}), {line_suffix})"


def _date_range_predicate(as_of_expr: str, months: int) -> str:
    return f"bar_date BETWEEN add_months({as_of_expr}, -{months:d}) AND {as_of_expr}"


def _get_requested_bars(bars: DataFrame, requests: DataFrame) -> DataFrame:
    symbols = requests.selectExpr(f"{names.provider_symbol('ticker')} AS ticker")
    return clean_bars(semi_join(bars, symbols))
