"""Shared window specifications for ordered series, with segmentation for very long series."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from quotemill.functions.sql import with_sql_columns, quoted, struct_of, aggregate_by
from quotemill.workspace import materialize, estimate_task_count

MAX_LISTED_SERIES = 1000


@dataclass(frozen=True)
class SeriesSpec:
    """Partitioning and ordering of series: ``keys`` identify a series and ``order`` is unique within it.

    Each series is normally one window partition. If a series may exceed ``block_rows`` rows, set
    ``segment`` to a SQL expression that is non-decreasing in sort order and has few rows per
    value, such as the date of an intraday timestamp. ``rolling`` and ``running_total`` then return
    the same results while distributing each series across tasks. This requires extra shuffles, so
    ``long`` can be set to a non-null SQL predicate on the keys that selects which series to segment.
    """

    keys: tuple[str, ...] = ("ticker",)
    order: tuple[str, ...] = ("bar_date",)
    segment: str | None = None
    block_rows: int = 50_000
    long: str | None = None

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, *self.order)

    def over(self, frame: str = "", reverse: bool = False) -> str:
        """Build the ``OVER`` clause for a series, in ascending order unless ``reverse`` is set."""
        keys = ", ".join(map(quoted, self.keys))
        order_by = ", ".join(
            quoted(name) + (" DESC" if reverse else "") for name in self.order
        )
        return f"OVER ({f'PARTITION BY {keys}' if keys else ''} ORDER BY {order_by} {frame})"

    def trailing(self, rows: int) -> str:
        """Build a window over the current row and up to ``rows - 1`` preceding rows."""
        if rows < 1:
            raise ValueError(f"A period must be at least 1, not {rows}.")
        return self.over(f"ROWS {rows - 1:d} PRECEDING")

    def so_far(self, reverse: bool = False) -> str:
        """Build a cumulative window over the current row and all earlier rows, or all later rows if reversed."""
        return self.over("ROWS UNBOUNDED PRECEDING", reverse)

    def whole(self) -> str:
        """Build an unbounded window over the entire series."""
        return self.over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def fits_a_task(self, rows: DataFrame) -> bool:
        """Return True if no series in ``rows`` exceeds ``block_rows``. Only per-series counts are shuffled."""
        max_size = (
            aggregate_by(rows, self.keys, _size="count(*)")
            .selectExpr("max(_size)")
            .first()[0]
        )
        return (max_size or 0) <= self.block_rows

    def segmented_if_long(self, rows: DataFrame, segment: str) -> SeriesSpec:
        """Return a spec that applies ``segment`` to the series in ``rows`` estimated to exceed ``block_rows``."""
        sizes_df = aggregate_by(
            rows, self.keys, _size=f"approx_count_distinct({struct_of(self.order)})"
        )
        return self.segmented_for(
            sizes_df.filter(f"_size > {self.block_rows:d}"), segment
        )

    def segmented_for(self, long_keys_df: DataFrame, segment: str) -> SeriesSpec:
        """Return a spec that applies ``segment`` to the series whose keys appear in ``long_keys_df``.

        Series are matched by key hash. If there are more than ``MAX_LISTED_SERIES``, every series is segmented.
        """
        hash_expr = f"xxhash64({struct_of(self.keys)})"
        key_hashes = long_keys_df.selectExpr(hash_expr).take(MAX_LISTED_SERIES + 1)
        if not key_hashes:
            return self
        predicate = (
            f"{hash_expr} IN ({', '.join(f'{value}L' for (value,) in key_hashes)})"
        )
        return replace(
            self,
            segment=segment,
            long=(
                predicate
                if self.keys and len(key_hashes) <= MAX_LISTED_SERIES
                else None
            ),
        )

    def sized_for(self, bars: DataFrame) -> SeriesSpec:
        """Apply ``segmented_if_long`` to daily bars, skipping it when the table's date range fits in one block."""
        date_col = quoted(self.order[0])
        span_days = bars.selectExpr(
            f"datediff(max({date_col}), min({date_col}))"
        ).first()[0]
        if span_days is None or span_days < self.block_rows:
            return self
        return self.segmented_if_long(bars, self.segmented_by_day().segment)

    def segmented_by_day(self) -> SeriesSpec:
        """Return a spec that splits daily bars into segments of ``block_rows`` days."""
        return replace(
            self,
            segment=f"floor(unix_date({quoted(self.order[0])}) / {self.block_rows})",
        )

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition unsegmented series by key, sized to the input. Their windows need this shuffle anyway."""
        if self.segment is None and self.keys:
            return rows.repartition(estimate_task_count(rows), *self.keys)
        return rows

    def apart(
        self, rows: DataFrame, step: Callable[[DataFrame, SeriesSpec], DataFrame]
    ) -> DataFrame:
        """Apply ``step`` to the ``long`` series with segmentation and to the rest without, then union the results.

        The long series' result is materialized; otherwise each chained call would double the query plan.
        """
        short_df = step(
            rows.filter(f"NOT ({self.long})"), replace(self, segment=None, long=None)
        )
        long_df = step(rows.filter(self.long), replace(self, long=None))
        return short_df.unionByName(materialize(long_df, "long-series"))

    def running_total(
        self, rows: DataFrame, so_far: str, total: str, weight: str = "1"
    ) -> DataFrame:
        """Add the cumulative sum of ``weight`` as column ``so_far`` and its series total as column ``total``.

        With the default weight, these are the 1-based row number and the series' row count.
        """
        if self.segment is None:
            windows = {so_far: self.so_far(), total: self.whole()}
            return with_sql_columns(
                rows,
                **{name: f"sum({weight}) {window}" for name, window in windows.items()},
            )
        if self.long:
            return self.apart(
                rows, lambda df, series: series.running_total(df, so_far, total, weight)
            )

        segment_keys = (*self.keys, "_segment")
        segmented_df = with_sql_columns(rows, _segment=self.segment)
        sizes_df = aggregate_by(segmented_df, segment_keys, _size=f"sum({weight})")
        offsets_df = SeriesSpec(self.keys, ("_segment",)).running_total(
            sizes_df, "_end", total, "_size"
        )
        local_sums_df = with_sql_columns(
            segmented_df,
            _within=f"sum({weight}) {SeriesSpec(segment_keys, self.order).so_far()}",
        )
        joined_df = _join_segment_summaries(local_sums_df, offsets_df, segment_keys)
        return joined_df.selectExpr(
            *map(quoted, rows.columns), f"_end - _size + _within AS {so_far}", total
        )

    def running_max(self, rows: DataFrame, name: str, value: str) -> DataFrame:
        """Add the cumulative maximum of ``value``, including the current row, as column ``name``."""
        if self.segment is None:
            return with_sql_columns(rows, **{name: f"max({value}) {self.so_far()}"})
        if self.long:
            return self.apart(
                rows, lambda df, series: series.running_max(df, name, value)
            )

        segment_keys = (*self.keys, "_segment")
        segmented_df = with_sql_columns(rows, _segment=self.segment)
        prior_window = SeriesSpec(self.keys, ("_segment",)).over(
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        prior_max_df = with_sql_columns(
            aggregate_by(segmented_df, segment_keys, _peak=f"max({value})"),
            _peak=f"max(_peak) {prior_window}",
        )
        local_max_df = with_sql_columns(
            segmented_df,
            _within=f"max({value}) {SeriesSpec(segment_keys, self.order).so_far()}",
        )
        joined_df = _join_segment_summaries(local_max_df, prior_max_df, segment_keys)
        return joined_df.selectExpr(
            *map(quoted, rows.columns), f"greatest(_peak, _within) AS {quoted(name)}"
        )

    def rolling(
        self,
        rows: DataFrame,
        window_fn: Callable[[DataFrame, SeriesSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply a window transform that reads at most ``before`` preceding and ``after`` following rows.

        Segmented series are split into overlapping blocks that include the neighbouring rows they need.
        ``window_fn`` must preserve its input columns and use the series spec passed to it.
        """
        if self.segment is None:
            return window_fn(rows, self)
        if self.long:
            return self.apart(
                rows, lambda df, series: series.rolling(df, window_fn, before, after)
            )

        block_size = self.block_rows
        first_block = f"greatest(_position - {after}, 1) DIV {block_size}"
        last_block = f"least(_position + {before}, _length) DIV {block_size}"
        numbered_df = self.running_total(rows, "_position", "_length")
        blocks_df = with_sql_columns(
            numbered_df, _block=f"explode(sequence({first_block}, {last_block}))"
        )
        by_block = SeriesSpec((*self.keys, "_block"), self.order)
        result_df = window_fn(by_block.distribute(blocks_df), by_block)
        return result_df.filter(f"_block = _position DIV {block_size}").drop(
            "_position", "_length", "_block"
        )

    def with_previous(self, rows: DataFrame, **expressions: str) -> DataFrame:
        """Add a lag column for each expression, holding its value on the previous row of the series."""

        def add_lag_columns(df: DataFrame, series: SeriesSpec) -> DataFrame:
            return with_sql_columns(
                df,
                **{
                    name: f"lag({expr}) {series.over()}"
                    for name, expr in expressions.items()
                },
            )

        return self.rolling(rows, add_lag_columns, before=1)

    def with_next(self, rows: DataFrame, **expressions: str) -> DataFrame:
        """Add a lead column for each expression, holding its value on the next row of the series."""

        def add_lead_columns(df: DataFrame, series: SeriesSpec) -> DataFrame:
            return with_sql_columns(
                df,
                **{
                    name: f"lead({expr}) {series.over()}"
                    for name, expr in expressions.items()
                },
            )

        return self.rolling(rows, add_lead_columns, after=1)

    def latest(self, rows: DataFrame, count: int = 1) -> DataFrame:
        """Return the latest ``count`` rows of each series, ranked by ``recency`` (1 is the latest).

        Spark applies the limit within each input partition first, so this is safe for series of any length.
        """
        ranked_df = with_sql_columns(
            rows, recency=f"row_number() {self.over(reverse=True)}"
        )
        return ranked_df.filter(f"recency <= {count:d}")


def _join_segment_summaries(
    rows: DataFrame, summaries_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Left join each row to its segment summary using a null-safe join key."""
    join_key = struct_of(keys)
    # Materialize the summaries; otherwise each chained call would double the query plan.
    materialized_df = materialize(
        with_sql_columns(summaries_df, _summary=join_key).drop(*keys), "segments"
    )
    return with_sql_columns(rows, _summary=join_key).join(
        materialized_df, "_summary", "left"
    )


BY_TICKER = SeriesSpec()
BY_SNAPSHOT = SeriesSpec(keys=("ticker", "snapshot_at"))
BY_FILE = SeriesSpec(keys=("file_name",), order=("bar_date", "line_no"))
