"""Vectorized rolling-window statistics over batches of rows that Spark has partitioned and sorted.

Spark re-aggregates a sliding window frame for every row, whereas here one array operation covers a whole batch.
Values are accumulated oldest first with the same arithmetic as Spark's windows, so the results are identical.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from quotemill.functions.sql import with_sql_columns
from quotemill.series import SeriesSpec


class RollingFrames:
    """Rolling-window aggregations over consecutive rows.

    ``values`` maps each expression to its array, and ``row_numbers`` are 1-based within each series.
    Every statistic covers the current row and up to ``period - 1`` preceding rows of its series, ignoring nulls.
    """

    def __init__(self, row_numbers: pa.Array, values: Mapping[str, pa.Array]):
        self._earlier = np.minimum(
            row_numbers.to_numpy() - 1, np.arange(len(row_numbers), dtype=np.int32)
        )
        self._values = values

    def __getitem__(self, expression: str) -> pa.Array:
        return self._values[expression]

    def mean(self, values: pa.Array, period: int) -> pa.Array:
        count = self._count(values, period)
        return pa.array(
            self._fold(np.add, 0.0, values, period) / count, mask=count == 0
        )

    def least(self, values: pa.Array, period: int) -> pa.Array:
        return pa.array(
            self._fold(np.fmin, np.nan, values, period),
            mask=self._count(values, period) == 0,
        )

    def greatest(self, values: pa.Array, period: int) -> pa.Array:
        return pa.array(
            self._fold(np.maximum, -np.inf, values, period),
            mask=self._count(values, period) == 0,
        )

    def deviation(self, values: pa.Array, period: int) -> pa.Array:
        """Compute the rolling sample standard deviation using Welford's algorithm."""
        data = values.fill_null(0.0).to_numpy()
        is_valid = values.is_valid().to_numpy(zero_copy_only=False)
        count, mean, m2 = np.zeros((3, len(values)))
        for current, lagged, mask in self._lags(period):
            mask &= is_valid[lagged]
            np.add(count[current], 1, out=count[current], where=mask)
            delta = data[lagged] - mean[current]
            mean_delta = delta / count[current]
            np.add(mean[current], mean_delta, out=mean[current], where=mask)
            np.add(
                m2[current], delta * (delta - mean_delta), out=m2[current], where=mask
            )
        return pa.array(np.sqrt(m2 / (count - 1)), mask=count < 2)

    def _fold(
        self, ufunc: np.ufunc, identity: float, values: pa.Array, period: int
    ) -> np.ndarray:
        data = values.fill_null(identity).to_numpy()
        result = np.full(len(values), identity)
        for current, lagged, mask in self._lags(period):
            ufunc(result[current], data[lagged], out=result[current], where=mask)
        return result

    def _count(self, values: pa.Array, period: int) -> np.ndarray:
        prefix_counts = np.append(
            0, np.cumsum(values.is_valid().to_numpy(zero_copy_only=False))
        )
        return (
            prefix_counts[1:]
            - prefix_counts[
                np.arange(len(values)) - np.minimum(self._earlier, period - 1)
            ]
        )

    def _lags(self, period: int) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the current-row slice, lagged-row slice and same-series mask for each lag, largest first."""
        size = len(self._earlier)
        for lag in reversed(range(min(period, size))):
            yield slice(lag, size), slice(size - lag), self._earlier[lag:] >= lag


def with_rolling_statistics(
    df: DataFrame,
    series: SeriesSpec,
    inputs: Sequence[str],
    compute_stats: Callable[[RollingFrames], Mapping[str, pa.Array]],
    output_cols: Sequence[str],
    lookback: int,
) -> DataFrame:
    """Add ``output_cols`` by applying ``compute_stats`` to the SQL expressions in ``inputs``.

    The statistics may look back at most ``lookback`` rows. The Python worker holds only the current
    batch and that many preceding rows, regardless of series length.
    """
    temp_exprs = {"_row_no": f"row_number() {series.over()}"} | {
        f"_in_{i}": f"double({expr})" for i, expr in enumerate(inputs)
    }
    passthrough_cols = df.columns

    def add_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = None
        for batch in batches:
            batch_inputs = batch.columns[len(passthrough_cols) :]
            columns = (
                [pa.concat_arrays(chunks) for chunks in zip(overlap, batch_inputs)]
                if overlap
                else batch_inputs
            )
            with np.errstate(all="ignore"):
                stats = compute_stats(
                    RollingFrames(columns[0], dict(zip(inputs, columns[1:])))
                )
            outputs = [
                stats[name][len(columns[0]) - batch.num_rows :] for name in output_cols
            ]
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_cols)], *outputs],
                [*passthrough_cols, *output_cols],
            )
            overlap = [column[max(len(column) - lookback, 0) :] for column in columns]

    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in output_cols)]
    )
    return (
        with_sql_columns(df, **temp_exprs)
        .sortWithinPartitions(*series.identity)
        .mapInArrow(add_statistics, schema)
    )
