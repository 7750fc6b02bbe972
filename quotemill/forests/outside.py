"""Score with a third-party model: any object with a ``predict`` method, in memory or serialized to a file."""

from collections.abc import Iterator, Sequence
from io import BytesIO
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.folder import Folder
from quotemill.forests.scoring import require_features
from quotemill.schema import CSV_HEADERS, FEATURES, PREDICTION
from quotemill.sources.objects import resolve_filesystem

try:
    from joblib import load
except ImportError:
    from pickle import load

ESTIMATOR_BUDGET_BYTES = 512 << 20


class UnusableModelError(ValueError):
    """The model is too large to broadcast or has no ``predict`` method."""


class Estimator(Protocol):
    def predict(self, features: pd.DataFrame) -> Sequence[float]: ...


def load_estimator(spark: SparkSession, location: str) -> Estimator:
    """Load an estimator from a pickle file, or from a joblib file if joblib is installed.

    Deserialization can execute arbitrary code, so only load trusted files.
    """
    filesystem, path = resolve_filesystem(Folder(spark, location).uri)
    with filesystem.open_input_file(path) as file:
        _require_broadcastable(file.size())
        estimator = load(BytesIO(file.read()))
    if not hasattr(estimator, "predict"):
        raise UnusableModelError(f"The object in {location} has no predict method.")
    return estimator


def predict_with(
    df: DataFrame,
    estimator: Estimator,
    features: Sequence[str] = FEATURES,
    output_col: str = PREDICTION,
) -> DataFrame:
    """Add the estimator's predictions, converting NaN to null.

    The estimator receives batches of ``features`` as pandas DataFrames. Their columns are renamed to
    the CSV headers if those match its ``feature_names_in_``.
    """
    require_features(df, features)
    pickled = cloudpickle.dumps(estimator)
    _require_broadcastable(len(pickled))
    model_broadcast = df.sparkSession.sparkContext.broadcast(pickled)
    headers = [CSV_HEADERS.get(name) for name in features]
    column_names = (
        headers
        if headers == list(getattr(estimator, "feature_names_in_", ()))
        else list(features)
    )

    @F.pandas_udf("double")
    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = cloudpickle.loads(model_broadcast.value)
        for batch in batches:
            yield pd.Series(
                np.asarray(
                    model.predict(batch.set_axis(column_names, axis=1)), dtype=float
                ).ravel()
            )

    return df.withColumn(output_col, predict_batches(F.struct(*features)))


def _require_broadcastable(size_bytes: int) -> None:
    if size_bytes > ESTIMATOR_BUDGET_BYTES:
        raise UnusableModelError(
            "The model is too large to broadcast. Upload its trees to a model registry instead."
        )
