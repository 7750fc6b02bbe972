"""Operators on the archive of overlapping snapshots: latest state, change detection and redundancy.

All functions take the raw archive, including duplicate rows. To avoid skew from frequently downloaded
tickers, work is partitioned by snapshot or by bar, with a task count that scales with the archive size.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from quotemill.functions.clock import hour_start, week_start
from quotemill.functions.sql import with_sql_columns, struct_of, aggregate_by
from quotemill.operators.cleaning import clean_bars, with_finite_values
from quotemill.schema import OHLCV, PRICES
from quotemill.series import BY_SNAPSHOT, SeriesSpec
from quotemill.workspace import materialize

BAR_KEYS = ("ticker", "bar_date")
SNAPSHOT_KEYS = BY_SNAPSHOT.keys
BY_DOWNLOAD_TIME = SeriesSpec(keys=("ticker",), order=("snapshot_at",))

# 2^14 HyperLogLog registers give a relative standard error of about 0.8 percent.
_SKETCH_BITS = 14


def get_latest_snapshots(archive: DataFrame) -> DataFrame:
    """Return only the bars from each ticker's latest snapshot."""
    latest_keys = aggregate_by(archive, ["ticker"], snapshot_at="max(snapshot_at)")
    return clean_bars(archive.join(latest_keys, list(SNAPSHOT_KEYS), "left_semi"))


def consolidate_snapshots(archive: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per bar, with its first and last snapshot times and snapshot count."""
    # Repartition first, or the distinct count would shuffle every row twice, along with its partial aggregates.
    partitioned = replace(BY_DOWNLOAD_TIME, keys=BAR_KEYS).distribute(
        with_finite_values(archive)
    )
    return aggregate_by(
        partitioned,
        BAR_KEYS,
        snapshot_at="max(snapshot_at)",
        first_seen_at="min(snapshot_at)",
        snapshots="count(DISTINCT snapshot_at)",
        **{name: f"max_by({name}, snapshot_at)" for name in OHLCV},
    )


def compute_adjustment_factors(
    archive: DataFrame, downloads: SeriesSpec = BY_DOWNLOAD_TIME
) -> DataFrame:
    """Compute the ``price_factor`` and ``volume_factor`` that adjust each snapshot to its ticker's latest basis.

    The provider rescales all earlier bars after a split or dividend. The adjustment is estimated as the median
    ratio between consecutive snapshots over their shared, completed bars with positive values, which is robust to
    isolated corrections. Each factor is the product of the ratios from that snapshot on; missing ratios count as 1.
    """
    downloads = _segment_downloads_if_long(downloads, archive)
    measures = {"price": "close_price", "volume": "volume"}
    by_bar = replace(downloads, keys=BAR_KEYS)
    bars = clean_bars(
        by_bar.distribute(archive.select(*BY_SNAPSHOT.identity, *measures.values())),
        BY_SNAPSHOT,
    )
    lead_columns = {f"_{name}": column for name, column in measures.items()}
    paired = by_bar.with_next(bars, _next_at="snapshot_at", **lead_columns).filter(
        "bar_date < date(snapshot_at)"
    )
    ratio_exprs = {
        name: f"if({column} > 0 AND {name} > 0, {name} / {column}, NULL)"
        for name, column in lead_columns.items()
    }
    bar_ratios = BY_SNAPSHOT.distribute(with_sql_columns(paired, **ratio_exprs))
    ratios = aggregate_by(
        bar_ratios,
        (*SNAPSHOT_KEYS, "_next_at"),
        **{name: f"median({name})" for name in lead_columns},
    )
    snapshots = downloads.with_next(
        archive.select(*SNAPSHOT_KEYS).distinct(), _next_at="snapshot_at"
    )
    snapshots = materialize(
        snapshots.join(ratios, [*SNAPSHOT_KEYS, "_next_at"], "left"), "ratios"
    )
    for name in measures:
        log_ratio = f"coalesce(ln(_{name}), 0D)"
        cumulative = downloads.running_total(snapshots, "_so_far", "_total", log_ratio)
        factor = f"nvl2(_next_at, exp(_total - _so_far) * coalesce(_{name}, 1D), 1D)"
        snapshots = with_sql_columns(cumulative, **{f"{name}_factor": factor}).drop(
            "_so_far", "_total"
        )
    return snapshots.select(*SNAPSHOT_KEYS, "price_factor", "volume_factor")


def build_adjusted_history(
    archive: DataFrame, downloads: SeriesSpec = BY_DOWNLOAD_TIME
) -> DataFrame:
    """Consolidate and back-adjust snapshots, so bars found only in older ones stay continuous across splits."""
    bars = BY_SNAPSHOT.distribute(consolidate_snapshots(archive)).join(
        compute_adjustment_factors(archive, downloads), list(SNAPSHOT_KEYS)
    )
    prices = (f"{name} * price_factor AS {name}" for name in PRICES)
    factors = ("price_factor", "volume_factor")
    return bars.selectExpr(
        *BAR_KEYS, "snapshot_at", *factors, *prices, "volume * volume_factor AS volume"
    )


def detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming bars that are new or newer than the existing ones. Both inputs must be unique per bar.

    ``outcome`` is 'inserted' for a new bar, 'updated' if any value differs and 'confirmed' otherwise.
    """
    baseline = existing.selectExpr(
        *BAR_KEYS, "snapshot_at AS _stored_at", f"{struct_of(OHLCV)} AS _stored"
    )
    upserts = incoming.join(baseline, list(BAR_KEYS), "left").filter(
        "_stored_at IS NULL OR snapshot_at > _stored_at"
    )
    outcome = f"""CASE
        WHEN _stored_at IS NULL THEN 'inserted'
        WHEN _stored = {struct_of(OHLCV)} THEN 'confirmed'
        ELSE 'updated'
    END"""
    return with_sql_columns(upserts, outcome=outcome).drop("_stored_at", "_stored")


def bar_versions(
    archive: DataFrame, downloads: SeriesSpec = BY_DOWNLOAD_TIME
) -> DataFrame:
    """Return every version of each bar with its validity interval (SCD Type 2)."""
    by_bar = replace(_segment_downloads_if_long(downloads, archive), keys=BAR_KEYS)
    observations = by_bar.with_previous(
        clean_bars(archive, BY_SNAPSHOT), _before=struct_of(OHLCV)
    )
    observations = by_bar.running_total(observations, "_sighting", "_sightings")
    changes = observations.filter(f"_before IS DISTINCT FROM {struct_of(OHLCV)}").drop(
        "_before"
    )
    if by_bar.segment:
        changes = materialize(changes, "versions")
    versions = by_bar.with_next(
        changes, valid_to="snapshot_at", _next_start="_sighting"
    )
    return by_bar.running_total(versions, "version_no", "_versions").selectExpr(
        *BAR_KEYS,
        "version_no",
        "snapshot_at AS valid_from",
        "valid_to",
        "coalesce(_next_start, _sightings + 1) - _sighting AS snapshots",
        *OHLCV,
    )


def snapshot_revisions(
    archive: DataFrame, downloads: SeriesSpec = BY_DOWNLOAD_TIME
) -> DataFrame:
    """Summarize how each snapshot differs from the ticker's previous snapshot.

    Each bar is compared with its previous occurrence, which counts only if it is in the immediately
    preceding snapshot. This reads the bars once and avoids a self-join.
    """
    downloads = _segment_downloads_if_long(downloads, archive)
    lagged = replace(downloads, keys=BAR_KEYS).with_previous(
        clean_bars(archive, BY_SNAPSHOT),
        _seen_at="snapshot_at",
        _before=struct_of(OHLCV),
    )
    counts = aggregate_by(
        with_sql_columns(lagged, _same=f"_before = {struct_of(OHLCV)}"),
        (*SNAPSHOT_KEYS, "_seen_at", "_same"),
        _count="count(*)",
        _first_date="min(bar_date)",
    )
    snapshot_pairs = downloads.with_previous(
        archive.select(*SNAPSHOT_KEYS).distinct(), previous_at="snapshot_at"
    )
    totals = aggregate_by(
        counts.join(snapshot_pairs, list(SNAPSHOT_KEYS)),
        (*SNAPSHOT_KEYS, "previous_at"),
        _bars="sum(_count)",
        changed="sum(if(_seen_at = previous_at AND NOT _same, _count, 0))",
        unchanged="sum(if(_seen_at = previous_at AND _same, _count, 0))",
        first_changed_date="min(_first_date) FILTER (WHERE _seen_at = previous_at AND NOT _same)",
    )
    return downloads.with_previous(totals, _earlier_bars="_bars").selectExpr(
        *SNAPSHOT_KEYS,
        "previous_at",
        "_bars - changed - unchanged AS added",
        "coalesce(_earlier_bars, 0) - changed - unchanged AS removed",
        "changed",
        "unchanged",
        "first_changed_date",
        "unchanged = greatest(_bars, _earlier_bars) AS redundant",
    )


def estimate_weekly_overlap(archive: DataFrame) -> DataFrame:
    """Return the stored row count and approximate distinct bar counts for each snapshot week.

    A single scan builds one mergeable HyperLogLog sketch per week, so only those few rows are sorted.
    """

    def cardinality_expr(sketch: str) -> str:
        # Union the sketch with itself: an unmerged sketch estimates from its update history, which depends on row order.
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    weeks = aggregate_by(
        with_sql_columns(archive, week_start=week_start("date(snapshot_at)")),
        ["week_start"],
        stored_rows="count(*)",
        _week=f"hll_sketch_agg(xxhash64(ticker, bar_date), {_SKETCH_BITS})",
    )
    return with_sql_columns(
        weeks,
        _so_far=f"hll_union_agg(_week) {SeriesSpec((), ('week_start',)).so_far()}",
    ).selectExpr(
        "week_start",
        "stored_rows",
        f"{cardinality_expr('_week')} AS distinct_bars",
        f"{cardinality_expr('_so_far')} AS distinct_bars_so_far",
    )


def _segment_downloads_if_long(downloads: SeriesSpec, archive: DataFrame) -> SeriesSpec:
    return downloads.segmented_if_long(archive, hour_start("snapshot_at"))
