"""Encode training examples as binned features, a label and per-tree bootstrap weights.

All sampling uses Spark's own samplers, seeded as in MLlib, so a given seed produces the same forest as MLlib.
The Java APIs are called because PySpark's ``RDD.sample`` and ``sampleByKey`` produce different random sequences.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.sql import with_sql_columns, quoted

_MIN_THRESHOLD_SAMPLE_ROWS = 10_000
_BOOTSTRAP_BATCH_SIZE = 1 << 16
# A chunk holds either consecutive examples or one tree's bootstrap weights for a single partition.
_CHUNK_SCHEMA = "is_draw boolean, number bigint, data binary"


class BinnedDataset(NamedTuple):
    """Cached chunks (``pieces``) spread over ``shares`` partitions, and the upper bounds of each feature's bins."""

    pieces: DataFrame
    thresholds: list[np.ndarray]
    shares: int
    trees: int


class BootstrapWeights(NamedTuple):
    """Cached chunks (``pieces``) of per-tree sample counts for the first ``rows`` positions of each partition.

    Weights depend on seed, partition and row position, not on the data, so they can be reused for any dataset
    with at most ``shares`` partitions and ``rows`` rows per partition.
    """

    pieces: DataFrame
    shares: int
    rows: int


class BinnedPartition(NamedTuple):
    """One partition's examples: ``bins`` by feature and row, ``labels``, and per-tree bootstrap weights (``draws``)."""

    number: int
    bins: np.ndarray
    labels: np.ndarray
    draws: list[np.ndarray]


def cast_to_doubles(columns: Sequence[str]) -> list[Column]:
    return [F.expr(f"double({quoted(name)})") for name in columns]


def replace_non_finite(values: pa.Array) -> np.ndarray:
    """Clamp feature values to a finite range, following Spark's sort order: nulls first, NaN last.

    Extreme prices can produce infinities. Tree splits depend only on the ordering of values.
    """
    return np.fmin(np.maximum(values.fill_null(-np.inf).to_numpy(), -1e300), 1e300)


def bin_examples(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    key_cols: Sequence[str],
    num_rows: int,
    num_partitions: int,
    max_bins: int,
    num_trees: int,
    seed: int,
    cached_weights: BootstrapWeights | None = None,
) -> BinnedDataset:
    """Bin all ``num_rows`` rows of ``train_df`` and hash-partition them. The caller must unpersist ``pieces``.

    ``cached_weights``, precomputed for the same tree count and seed, are reused if they cover every partition and row.
    """
    keys = [f"_key_{n}" for n in range(len(key_cols))]
    value_cols = (*cast_to_doubles([label_col]), F.array(cast_to_doubles(feature_cols)))
    examples = train_df.select(*key_cols, *value_cols).toDF(
        *keys, "_label", "_features"
    )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)

    num_bins = min(max_bins, num_rows)
    fraction = min(max(num_bins * num_bins, _MIN_THRESHOLD_SAMPLE_ROWS) / num_rows, 1.0)
    sample = (
        examples
        if fraction == 1
        else _lookup_examples(
            examples,
            _sample_rows(repartition_and_sort(examples.select(keys)), fraction, seed),
        )
    )
    columns = _to_feature_major(
        sample.select("_features").toArrow()[0].combine_chunks()
    )
    thresholds = [
        _compute_bin_thresholds(column, fraction * num_rows, num_bins)
        for column in columns
    ]
    record_dtype = _record_dtype(thresholds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(batch.num_rows, record_dtype)
            records["label"] = batch["_label"].to_numpy()
            for feature_index, (bounds, column) in enumerate(
                zip(thresholds, _to_feature_major(batch["_features"]))
            ):
                records["bins"][:, feature_index] = bounds.searchsorted(column)
            data = pa.Array.from_buffers(
                pa.binary(record_dtype.itemsize),
                len(records),
                [None, pa.py_buffer(records)],
            )
            yield pa.record_batch(
                [*batch.columns[: len(keys)], data.cast(pa.binary())], [*keys, "data"]
            )

    encoded = examples.mapInArrow(
        encode, examples.selectExpr(*keys, "binary(NULL) AS data").schema
    )
    example_chunks = (
        repartition_and_sort(encoded)
        .select("data")
        .mapInArrow(_pack_chunks, _CHUNK_SCHEMA)
    )
    max_partition_rows = (
        examples.groupBy(F.pmod(F.hash(*keys), F.lit(num_partitions)))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    if (
        cached_weights
        and num_partitions <= cached_weights.shares
        and max_partition_rows <= cached_weights.rows
    ):
        weight_chunks = with_sql_columns(
            cached_weights.pieces.filter(f"share < {num_partitions:d}"),
            data=f"substring(data, 1, {max_partition_rows:d})",
        )
    else:
        weight_chunks = _generate_bootstrap_weights(
            train_df.sparkSession, num_partitions, max_partition_rows, num_trees, seed
        )
    chunks = (
        with_sql_columns(example_chunks, share="spark_partition_id()")
        .union(weight_chunks)
        .repartitionById(num_partitions, "share")
    )
    return BinnedDataset(
        chunks.persist(StorageLevel.DISK_ONLY), thresholds, num_partitions, num_trees
    )


def precompute_bootstrap_weights(
    spark: SparkSession,
    num_partitions: int,
    mean_partition_rows: float,
    num_trees: int,
    seed: int,
) -> BootstrapWeights:
    """Compute and cache bootstrap weights, with headroom for partition skew. The caller must unpersist ``pieces``."""
    rows_per_partition = ceil(mean_partition_rows + 6 * sqrt(mean_partition_rows))
    chunks = _generate_bootstrap_weights(
        spark, num_partitions, rows_per_partition, num_trees, seed
    ).persist(StorageLevel.DISK_ONLY)
    chunks.count()
    return BootstrapWeights(chunks, num_partitions, rows_per_partition)


def read_binned_partition(
    batches: Iterable[pa.RecordBatch],
    thresholds: Sequence[np.ndarray],
    feature_indices: Sequence[int],
) -> BinnedPartition:
    """Reassemble one partition from its chunks, keeping only the features at ``feature_indices``."""
    example_chunks = {}
    weight_chunks = {}
    partition_id = 0
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        (weight_chunks if chunk["is_draw"] else example_chunks)[
            chunk["number"]
        ], partition_id = (chunk["data"], chunk["share"])
    records = np.frombuffer(
        b"".join(map(example_chunks.pop, sorted(example_chunks))),
        _record_dtype(thresholds),
    )
    weights = [
        np.frombuffer(weight_chunks[tree_id], np.uint8)[: len(records)]
        for tree_id in sorted(weight_chunks)
    ]
    bins = np.stack(
        [records["bins"][:, feature_index] for feature_index in feature_indices]
    )
    return BinnedPartition(partition_id, bins, records["label"].copy(), weights)


def max_bin_count(thresholds: Sequence[np.ndarray]) -> int:
    """Return the maximum number of bins across all features."""
    return max(map(len, thresholds)) + 1


def _record_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.dtype(
        [
            ("label", np.float64),
            ("bins", np.min_scalar_type(max_bin_count(thresholds)), (len(thresholds),)),
        ]
    )


def _to_feature_major(features: pa.ListArray) -> np.ndarray:
    return replace_non_finite(features.flatten()).reshape(len(features), -1).T


def _make_chunk(is_weight_chunk: bool, chunk_id: int, data: bytes) -> pa.RecordBatch:
    return pa.record_batch(
        {"is_draw": [is_weight_chunk], "number": [chunk_id], "data": [data]}
    )


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk_id, batch in enumerate(batches):
        records = batch["data"]
        yield _make_chunk(
            False,
            chunk_id,
            records.buffers()[2][: records.total_values_length].to_pybytes(),
        )


def _sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    spark = df.sparkSession
    sampler_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sampler_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _lookup_examples(examples: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one example per row of ``keys_df``, which must be small and may contain duplicates or nulls."""
    indexed_keys = with_sql_columns(keys_df, _pick="monotonically_increasing_id()")
    lookup_keys = keys_df.sparkSession.createDataFrame(
        indexed_keys.toArrow(), indexed_keys.schema
    )
    join_conditions = [
        examples[name].eqNullSafe(lookup_keys[name]) for name in keys_df.columns
    ]
    return examples.join(F.broadcast(lookup_keys), join_conditions).dropDuplicates(
        ["_pick"]
    )


def _compute_bin_thresholds(
    sample: np.ndarray, expected_rows: float, num_bins: int
) -> np.ndarray:
    """Return midpoint thresholds for roughly equal-frequency bins, zero-padding the sample to ``expected_rows``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > np.finfo(
        float
    ).eps * counts.sum() * 100:
        index = values.searchsorted(0.0)
        values = np.insert(values, index, 0.0)
        counts = np.insert(counts.astype(float), index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    split_indices = []
    target_count = stride = expected_rows / num_bins
    for index, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            split_indices.append(index)
            target_count += stride
    return midpoints[split_indices]


def _generate_bootstrap_weights(
    spark: SparkSession,
    num_partitions: int,
    rows_per_partition: int,
    num_trees: int,
    seed: int,
) -> DataFrame:
    """Sample row positions with replacement and return their counts for each partition and tree."""
    jvm = spark._jvm
    weights_per_partition = rows_per_partition * num_trees
    encoders = jvm.org.apache.spark.sql.Encoders
    pair_rdd = jvm.org.apache.spark.api.java.JavaPairRDD
    # Sampled positions are sorted and close together, so the low byte of each is enough to recover the deltas.
    positions = spark.range(
        0, num_partitions * weights_per_partition, 1, num_partitions
    ).selectExpr("0", f"tinyint((id % {weights_per_partition} & 255) - 128)")
    pairs = getattr(positions._jdf, "as")(
        encoders.tuple(encoders.INT(), encoders.BYTE())
    ).javaRDD()
    sampled_rdd = pair_rdd.fromJavaRDD(pairs).sampleByKey(True, {0: 1.0}, seed + 1)
    class_tag = jvm.scala.reflect.ClassTag
    sampled_bytes = (
        pair_rdd.fromRDD(sampled_rdd.rdd(), class_tag.Int(), class_tag.Byte())
        .values()
        .rdd()
        .glom()
    )

    def count_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deltas = np.diff(
                np.frombuffer(batch[0][0].as_buffer(), np.uint8), prepend=np.uint8(128)
            )
            counts = np.zeros(weights_per_partition, np.uint8)
            last_position = 0
            for start in range(0, len(deltas), _BOOTSTRAP_BATCH_SIZE):
                sampled_positions = last_position + deltas[
                    start : start + _BOOTSTRAP_BATCH_SIZE
                ].cumsum(dtype=int)
                np.add.at(counts, sampled_positions, np.uint8(1))
                last_position = sampled_positions[-1]
            for tree_id in range(num_trees):
                yield _make_chunk(True, tree_id, counts[tree_id::num_trees].tobytes())

    sampled_df = DataFrame(
        spark._jsparkSession.createDataset(sampled_bytes, encoders.BINARY()).toDF(),
        spark,
    )
    return with_sql_columns(
        sampled_df.mapInArrow(count_samples, _CHUNK_SCHEMA),
        share="spark_partition_id()",
    )
