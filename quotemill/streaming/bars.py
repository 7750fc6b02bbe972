"""Streaming jobs for individual bars and ticker requests."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import with_sql_columns, struct_of, aggregate_by
from quotemill.operators.cleaning import clean_bars
from quotemill.operators.indicators import LOOKBACK, with_indicators
from quotemill.plans import ingest
from quotemill.plans.archive import HistoryTable
from quotemill.schema import INDICATORS, build_ddl
from quotemill.series import BY_TICKER
from quotemill.streaming.job import StreamJob


class RequestIngest(StreamJob):
    """Serves ticker requests from the static table ``bars``, writing each file under ``lake`` only once."""

    def __init__(self, spark: SparkSession, folder: str, bars: DataFrame, lake: str):
        super().__init__(spark, folder)
        self._bars = bars
        self._lake = lake
        self._files = self.table("files", ingest.LANDED_FILES_SCHEMA, ["file_name"])
        schema = "request_id bigint, ticker string, requested_at timestamp_ntz, status string, file_name string"
        self._requests = self.table("requests", schema, ["request_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = ingest.with_file_names(batch_df)
        existing_files_df = self._files.read(matching=requests_df.select("file_name"))
        pending_df = requests_df.join(existing_files_df, "file_name", "left_anti")
        new_files_df = self._files.upsert(
            ingest.land_files(pending_df, self._bars, self._lake)
        )
        self._requests.upsert(
            ingest.build_outcome_report(
                requests_df, existing_files_df.unionByName(new_files_df)
            )
        )

    def result(self) -> DataFrame:
        successful_df = self._requests.read().filter("status = 'success'")
        request_stats_df = aggregate_by(
            successful_df,
            ["file_name"],
            requests="count(*)",
            first_requested_at="min(requested_at)",
        )
        columns = (
            "file_name",
            "ticker",
            "requests",
            "first_requested_at",
            "bars",
            "first_date",
            "last_date",
        )
        return self._files.read().join(request_stats_df, "file_name").select(*columns)

    def requests_without_data(self) -> DataFrame:
        """Return the requests for which the provider has no bars."""
        return (
            self._requests.read()
            .filter("status = 'not_found'")
            .select("request_id", "ticker", "requested_at")
        )


class HistoryUpsert(StreamJob):
    """Upserts bars into the history table, keeping each bar's most recently downloaded values."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = HistoryTable(spark, f"{folder}/history")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.merge_archive(batch_df)

    def result(self) -> DataFrame:
        return self._history.read()


class LatestIndicators(StreamJob):
    """Maintains the indicators for each ticker's latest bar.

    The state also holds each ticker's 50 latest bars, which cover the indicators' full lookback. Each
    micro-batch recomputes only the tickers it contains, using the same windows as the batch jobs.
    """

    _BAR = ("bar_date", "high_price", "low_price", "close_price")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{build_ddl(('ticker', 'bar_date', 'close_price', *INDICATORS))}, tail array<struct<{build_ddl(self._BAR)}>>"
        self._latest = self.table("indicators", schema, ["ticker"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        bars_df = batch_df.select("ticker", *self._BAR)
        if not self._latest.is_empty():
            bars_df = bars_df.union(
                self._latest.read(matching=batch_df.select("ticker")).selectExpr(
                    "ticker", "inline(tail)"
                )
            )
        recent_df = BY_TICKER.latest(clean_bars(bars_df), LOOKBACK + 1)
        state_df = with_sql_columns(
            with_indicators(recent_df),
            tail=f"collect_list({struct_of(self._BAR)}) {BY_TICKER.whole()}",
        )
        self._latest.upsert(state_df.filter("recency = 1"))

    def result(self) -> DataFrame:
        return self._latest.read().drop("tail")
