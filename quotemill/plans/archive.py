"""Jobs that keep stored tables in sync with the snapshot archive."""

import uuid
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from quotemill.forests.scoring import Scorer
from quotemill.functions.sql import with_sql_columns, struct_of, aggregate_by
from quotemill.operators import history
from quotemill.operators.cleaning import clean_bars
from quotemill.operators.examples import complete_rows
from quotemill.operators.history import BAR_KEYS, SNAPSHOT_KEYS
from quotemill.operators.indicators import (
    LOOKBACK,
    with_indicators,
    with_indicators_where,
)
from quotemill.operators.quality import with_faults
from quotemill.plans.files import PREDICTION_LINEAGE, with_prediction_lineage
from quotemill.schema import INDICATORS, OHLCV, PREDICTION, build_ddl
from quotemill.series import BY_SNAPSHOT, BY_TICKER, SeriesSpec
from quotemill.sources import bar_csv
from quotemill.sources.keyed_table import KeyedTable
from quotemill.workspace import materialize, scratch_scope, store

HISTORY_SCHEMA = build_ddl((*BAR_KEYS, "snapshot_at", *OHLCV))


def quarantine_faulty_bars(archive: DataFrame, path: str) -> DataFrame:
    """Validate bars, write them to a new table at ``path`` partitioned by ``verdict``, and return the quarantined rows."""
    validated = with_faults(clean_bars(archive, BY_SNAPSHOT))
    validated = with_sql_columns(
        validated, verdict="if(size(faults) = 0, 'clean', 'quarantine')"
    )
    validated.write.partitionBy("verdict").parquet(path)
    return (
        archive.sparkSession.read.schema(validated.schema)
        .parquet(path)
        .filter("verdict = 'quarantine'")
    )


class HistoryTable:
    """Stores the latest version of each bar. An older snapshot never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            f"{HISTORY_SCHEMA}, outcome string",
            BAR_KEYS,
            newest_by=["snapshot_at"],
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("outcome")

    def merge_archive(self, archive: DataFrame) -> None:
        """Upsert archived bars without reading the existing rows."""
        self._table.upsert(
            with_sql_columns(
                history.consolidate_snapshots(archive), outcome="string(NULL)"
            )
        )

    def merge_files(self, files: DataFrame) -> DataFrame:
        """Upsert only the new or more recent bars from raw CSV files, and return them with their ``outcome``."""
        parsed = bar_csv.with_tagged_ticker(
            bar_csv.parse_bars(bar_csv.with_download_tags(files))
        )
        latest = SeriesSpec(BAR_KEYS, ("snapshot_at", "file_name", "line_no")).latest(
            parsed.filter("ticker IS NOT NULL")
        )
        with scratch_scope():
            incoming = materialize(
                latest.select(*BAR_KEYS, "snapshot_at", *OHLCV), "incoming"
            )
            existing = self._table.read(matching=incoming.select("ticker"))
            return self._table.upsert(history.detect_changes(existing, incoming))


class FeatureTable:
    """Stores the indicators for each bar and refreshes them incrementally."""

    _INPUTS = ("high_price", "low_price", "close_price")

    def __init__(self, spark: SparkSession, path: str, series: SeriesSpec = BY_TICKER):
        self._table = KeyedTable(
            spark, path, build_ddl((*BAR_KEYS, *self._INPUTS, *INDICATORS)), BAR_KEYS
        )
        self._series = series

    def read(self) -> DataFrame:
        return self._table.read()

    def refresh(self, bars: DataFrame) -> DataFrame:
        """Refresh the table from the latest values in ``bars`` (one row per key) and return the upserted rows.

        These are the new or changed bars, plus every bar whose lookback window includes one.
        """
        bars = bars.select(*BAR_KEYS, *self._INPUTS)
        if self._table.is_empty():
            return self._table.upsert(with_indicators(bars, self._series))

        input_struct = struct_of(self._INPUTS)
        existing = self._table.read(matching=bars.select("ticker")).selectExpr(
            *BAR_KEYS, f"{input_struct} AS _old"
        )
        merged = existing.join(
            bars.selectExpr(*BAR_KEYS, f"{input_struct} AS _new"),
            list(BAR_KEYS),
            "full",
        )
        merged = with_sql_columns(
            merged,
            _now="coalesce(_new, _old)",
            _touched="coalesce(_new, _old) IS DISTINCT FROM _old",
        )

        def recompute_indicators(block: DataFrame, series: SeriesSpec) -> DataFrame:
            flagged = with_sql_columns(
                block, _affected=f"max(_touched) {series.trailing(LOOKBACK + 1)}"
            )
            return with_indicators_where(flagged, "_affected", series)

        return self._table.upsert(
            self._series.rolling(
                merged.select(*BAR_KEYS, "_now.*", "_touched"),
                recompute_indicators,
                LOOKBACK,
            )
        )


class PredictionArchive:
    """Stores the predictions for each archived snapshot.

    Each scoring batch (``wave``) writes its own partition and then commits its snapshots to a ledger. Only
    rows referenced by the ledger are visible, so a snapshot's predictions are replaced atomically.
    """

    _LEDGER = """ticker string, snapshot_at timestamp_ntz, model_id bigint, bars bigint, scored_rows bigint,
        min_prediction double, mean_prediction double, max_prediction double, wave string"""

    # Target batch size; roughly the most work lost if the job is interrupted.
    bars_per_wave = 50_000_000

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows = f"{path}/predictions"
        self._ledger = KeyedTable(spark, f"{path}/ledger", self._LEDGER, SNAPSHOT_KEYS)

    def summary(self) -> DataFrame:
        """Return the model ID, row counts and prediction statistics for each snapshot."""
        return self._ledger.read().drop("wave")

    def predictions(self) -> DataFrame:
        """Return the prediction rows currently referenced by the ledger."""
        all_predictions = self._spark.read.parquet(self._rows)
        return all_predictions.join(
            self._ledger.read(), [*SNAPSHOT_KEYS, "wave"], "left_semi"
        ).drop("wave")

    def rescore(
        self, archive: DataFrame, scorer: Scorer, run_time: datetime | None = None
    ) -> int:
        """Score the snapshots not yet scored by the latest model, and return their count.

        Regardless of the number of batches, the archive is scanned once for keys and once for values.
        Only snapshots too large for a single task are segmented.
        """
        completed = self._ledger.read().filter(f"model_id = {scorer.newest_id}")
        bar_counts = aggregate_by(
            archive.join(completed, list(SNAPSHOT_KEYS), "left_anti"),
            SNAPSHOT_KEYS,
            bars="count(DISTINCT bar_date)",
        )
        pending = materialize(bar_counts, "pending")
        num_snapshots, total_bars = pending.selectExpr(
            "count(*)", "coalesce(sum(bars), 0)"
        ).first()
        oversized = pending.filter(f"bars > {BY_SNAPSHOT.block_rows}")
        series = BY_SNAPSHOT.segmented_for(
            oversized, BY_SNAPSHOT.segmented_by_day().segment
        )
        num_batches = ceil(total_bars / self.bars_per_wave)
        batch_expr = f"pmod(xxhash64(ticker, snapshot_at), {max(num_batches, 1)})"
        pending_bars = archive.select(*BY_SNAPSHOT.identity, *OHLCV).join(
            pending, list(SNAPSHOT_KEYS), "left_semi"
        )
        pending_bars = with_sql_columns(pending_bars, _wave=batch_expr)
        with scratch_scope():
            if num_batches > 1 or series.segment:
                pending_bars = materialize(
                    pending_bars.hint("rebalance", "_wave"),
                    "waves",
                    partition_by=["_wave"],
                )
            for batch_index in range(num_batches):
                bars = series.distribute(
                    clean_bars(pending_bars.filter(f"_wave = {batch_index}"), series)
                )
                scored = with_prediction_lineage(
                    scorer.predict(complete_rows(bars, series)), run_time
                )
                predictions = scored.select(
                    *series.identity,
                    "close_price",
                    "model_id",
                    PREDICTION,
                    *PREDICTION_LINEAGE,
                )
                self._publish(
                    with_sql_columns(
                        pending.filter(f"{batch_expr} = {batch_index}"),
                        model_id=scorer.newest_id,
                    ),
                    predictions,
                )
        return num_snapshots

    def _publish(self, snapshots: DataFrame, predictions: DataFrame) -> None:
        batch_id = f"w{uuid.uuid4().hex}"
        stats = aggregate_by(
            store(predictions, f"{self._rows}/wave={batch_id}"),
            SNAPSHOT_KEYS,
            scored_rows="count(*)",
            min_prediction=f"min({PREDICTION})",
            mean_prediction=f"avg({PREDICTION})",
            max_prediction=f"max({PREDICTION})",
        )
        entries = snapshots.join(stats, list(SNAPSHOT_KEYS), "left")
        self._ledger.upsert(
            with_sql_columns(
                entries, scored_rows="coalesce(scored_rows, 0)", wave=f"'{batch_id}'"
            )
        )
