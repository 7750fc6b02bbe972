"""Access to the data lake tables used by queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.forests.registry import ModelRegistry
from quotemill.operators import examples
from quotemill.operators.cleaning import PreparedBars, prepare_series
from quotemill.operators.indicators import with_indicators
from quotemill.plans.training import TrainingList
from quotemill.schema import OHLCV
from quotemill.series import BY_SNAPSHOT, BY_TICKER, SeriesSpec
from quotemill.sources.parquet import read_table, stream_table
from quotemill.sources.raw_files import read_raw_files

AS_OF = date(2025, 6, 30)
RUN_TIME = datetime(2025, 7, 1)
BUCKET = "lake"


class Tables:
    """Reader for a directory that stores each table in ``schema.TABLE_SCHEMAS`` as ``{name}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._series: dict[str, PreparedBars] = {}
        self.models = ModelRegistry(spark, folder)

    def path(self, table_name: str) -> str:
        return f"{self._folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self._spark, self.path(table_name), table_name)

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_table(self._spark, self.path(table_name), table_name)

    def raw_csv_files(self) -> DataFrame:
        return read_raw_files(self._spark, self.path("raw_files"))

    def training_list(self) -> TrainingList:
        return TrainingList.of_raw_files(
            self.read("training_list"), self.path("raw_files")
        )

    def daily_bars(self) -> DataFrame:
        """Return the provider's cleaned OHLCV bars. Use ``by_ticker`` as their series spec."""
        return self._prepared("daily_bars", BY_TICKER).bars

    def snapshot_bars(self) -> DataFrame:
        """Return the archive's cleaned OHLCV bars. Use ``by_snapshot`` as their series spec."""
        return self._prepared("snapshot_bars", BY_SNAPSHOT).bars

    @property
    def by_ticker(self) -> SeriesSpec:
        return self._prepared("daily_bars", BY_TICKER).series

    @property
    def by_snapshot(self) -> SeriesSpec:
        return self._prepared("snapshot_bars", BY_SNAPSHOT).series

    def indicators(self) -> DataFrame:
        return with_indicators(self.daily_bars(), self.by_ticker)

    def complete_rows(self) -> DataFrame:
        return examples.complete_rows(self.daily_bars(), self.by_ticker)

    def training_set(self) -> DataFrame:
        return examples.training_set(self.daily_bars(), self.by_ticker)

    def complete_set(self) -> DataFrame:
        return examples.training_set_with_unlabelled(self.daily_bars(), self.by_ticker)

    def held_out_set(self) -> DataFrame:
        return examples.held_out_set(self.daily_bars(), self.by_ticker)

    def _prepared(self, table_name: str, series: SeriesSpec) -> PreparedBars:
        if table_name not in self._series:
            self._series[table_name] = prepare_series(
                self.read(table_name).select(*series.identity, *OHLCV), series
            )
        return self._series[table_name]
