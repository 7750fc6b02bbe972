"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Labelled documents are split into folds, and a lexicon is learnt from words associated with the toxic label.
Each document's features use out-of-fold lexicon weights to avoid target leakage, so the lexicon behaves
in training as it does on unseen text. One fold is held out from tree training for calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.arrays import iter_batch_ranges, unpack_binary
from quotemill.llm.blocks import deduplicate_documents
from quotemill.llm.frames import settle
from quotemill.llm.toxicity_features import Lexicon, distinct_words, feature_matrix
from quotemill.llm.words import BATCH_BYTES, make_text_udf

FOLDS = 5

_MAX_WORD_LENGTH = 40
_ROWS_PER_FIT_TASK = 25_000
# Weight of the raw GBT probability in the final score; preserves ranking where the calibration curve is flat.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    ``max_labels`` caps the number of labelled ids used for training; larger sets are sampled by hash.
    The lexicon keeps the top ``max_lexicon`` words by log-likelihood ratio, among those whose ratio
    is at least ``least_evidence``.
    """

    max_labels: int = 200_000
    max_lexicon: int = 20_000
    least_evidence: float = 6.0
    trees: int = 15
    depth: int = 3
    step: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the calibrated toxicity probability based only on its text.

        Null text is scored as an empty string. Duplicate rows are preserved, and empty input gives empty output.
        """
        features = docs.select(
            "doc_id", _features(docs.sparkSession, self.lexicon, F.lit(FOLDS))
        )
        calibrated = self.calibration.transform(_with_raw_score(self.trees, features))
        score = (1 - _TIE_BREAK) * F.col("calibrated") + _TIE_BREAK * F.col("raw")
        return calibrated.select("doc_id", score.alias("score"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        weights = pa.array(self.lexicon.weights.tolist(), pa.list_(pa.float64()))
        lexicon = spark.createDataFrame(
            pa.table({"word": self.lexicon.words, "weights": weights})
        )
        lexicon.write.parquet(f"{path}/lexicon")
        self.trees.save(f"{path}/trees")
        self.calibration.save(f"{path}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(
            _collect_lexicon(spark.read.parquet(f"{path}/lexicon")),
            GBTClassificationModel.load(f"{path}/trees"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are dropped, and an id or text with conflicting labels is treated as toxic.
    Duplicate texts and rows count once. The empty string is always added as a negative example, so a
    model trained without labels flags nothing. The corpus is scanned once; all later passes read only
    the labelled texts.
    """
    spark = docs.sparkSession
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    sample = doc_labels.orderBy(
        F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id"
    ).limit(settings.max_labels)
    texts = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    labelled = settle(
        texts.join(F.broadcast(sample), "doc_id").withColumn(
            "text_key", F.xxhash64("text")
        ),
        "labelled",
    )
    deduplicated = labelled.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    text_labels = settle(deduplicated, "labels")
    capped_labels = text_labels.orderBy("text_key").limit(settings.max_labels)
    examples = deduplicate_documents(
        labelled.drop("label").join(F.broadcast(capped_labels), ["doc_id", "text_key"])
    )
    examples = examples.selectExpr(
        "text", "label", f"int(pmod(text_key, {FOLDS})) AS fold"
    )

    lexicon = _learn_lexicon(
        examples, text_labels.agg(F.avg("label")).first()[0] or 0.0, settings
    )
    examples = examples.union(
        spark.range(2, numPartitions=1).selectExpr("''", "0", "int(id)")
    )
    features = settle(
        examples.select("label", "fold", _features(spark, lexicon, F.col("fold"))),
        "features",
    )

    # Sort deterministically, because GBT feature binning depends on row order.
    n_partitions = features.count() // _ROWS_PER_FIT_TASK + 1
    train_df = (
        features.filter("fold > 0")
        .orderBy(F.xxhash64("features"), "label")
        .coalesce(n_partitions)
    )
    classifier = GBTClassifier(
        featuresCol="vector",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step,
        maxBins=128,
        minInstancesPerNode=2,
        seed=settings.seed,
    )
    trees = classifier.fit(train_df.withColumn("vector", array_to_vector("features")))
    # Low-weight anchor points at 0 and 1 keep the calibration curve defined if the holdout fold has only one class.
    anchors = spark.range(2, numPartitions=1).selectExpr(
        "double(id)", "int(id)", "0.5D"
    )
    holdout_df = (
        _with_raw_score(trees, features.filter("fold = 0"))
        .selectExpr("raw", "label", "1D AS weight")
        .union(anchors)
    )
    isotonic = IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="calibrated"
    )
    return ToxicityModel(
        lexicon, trees, isotonic.fit(holdout_df.coalesce(n_partitions))
    )


def _learn_lexicon(
    examples: DataFrame, toxic_rate: float, settings: ToxicitySettings
) -> Lexicon:
    """Weight each word by the toxic rate of the texts containing it, excluding each fold in turn, then using all."""
    counts = examples.mapInArrow(
        _count_words, "word binary, fold int, toxic long, texts long"
    )
    counts_template = "struct(sum(if(fold = {0}, 0, toxic)) AS toxic, sum(if(fold = {0}, 0, texts)) AS texts)"
    out_of_fold_counts = [
        F.expr(counts_template.format(fold)) for fold in range(FOLDS + 1)
    ]
    word_stats = counts.groupBy("word").agg(F.array(*out_of_fold_counts).alias("views"))
    prior = min(max(toxic_rate, 1e-6), 1 - 1e-6)

    def log_likelihood_ratio(stats: Column) -> Column:
        outcomes = (
            (stats["toxic"], prior),
            (stats["texts"] - stats["toxic"], 1 - prior),
        )
        terms = (
            F.when(n > 0, n * F.log(n / (stats["texts"] * prob))).otherwise(0)
            for n, prob in outcomes
        )
        return F.when(stats["toxic"] > prior * stats["texts"], sum(terms)).otherwise(0)

    def compute_weight(stats: Column) -> Column:
        excess_rate = (stats["toxic"] - prior * stats["texts"]) / (
            (1 - prior) * (stats["texts"] + 2)
        )
        return F.when(
            log_likelihood_ratio(stats) >= settings.least_evidence, excess_rate**2
        ).otherwise(0.0)

    candidates = word_stats.withColumn(
        "evidence", F.array_max(F.transform("views", log_likelihood_ratio))
    )
    candidates = candidates.filter(
        F.col("evidence") >= settings.least_evidence
    ).orderBy(F.desc("evidence"), "word")
    weights = F.transform("views", compute_weight).alias("weights")
    return _collect_lexicon(
        candidates.limit(settings.max_lexicon).select("word", weights)
    )


def _count_words(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in examples:
        for start, end in iter_batch_ranges(
            unpack_binary(batch["text"])[1], BATCH_BYTES
        ):
            row_indices, word_ids, vocabulary = distinct_words(batch["text"][start:end])
            labels, folds = (
                batch[name].to_numpy()[start + row_indices]
                for name in ("label", "fold")
            )
            n_texts = np.bincount(word_ids * FOLDS + folds)
            n_toxic = np.bincount(word_ids * FOLDS + folds, labels)
            bins = np.flatnonzero(n_texts)
            bins = bins[
                np.diff(unpack_binary(vocabulary)[1])[bins // FOLDS] <= _MAX_WORD_LENGTH
            ]
            columns = (
                vocabulary.take(bins // FOLDS),
                np.int32(bins % FOLDS),
                np.int64(n_toxic[bins]),
                n_texts[bins],
            )
            yield pa.record_batch(list(columns), ["word", "fold", "toxic", "texts"])


def _collect_lexicon(lexicon_df: DataFrame) -> Lexicon:
    table = lexicon_df.toArrow()
    return Lexicon(
        table["word"].combine_chunks(),
        np.reshape(table["weights"].to_pylist(), (-1, FOLDS + 1)),
    )


def _features(spark: SparkSession, lexicon: Lexicon, fold: Column) -> Column:
    broadcast_lexicon = spark.sparkContext.broadcast(tuple(lexicon))

    def extract_features(texts: pa.Array, folds: pa.Array) -> dict:
        return {
            "features": list(
                feature_matrix(
                    texts, Lexicon(*broadcast_lexicon.value), folds.to_numpy()
                )
            )
        }

    result = make_text_udf(extract_features, "features array<double>")(
        F.col("text").cast("string"), fold
    )
    return result["features"].alias("features")


def _with_raw_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    scored = trees.transform(df.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1])
