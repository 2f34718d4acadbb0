"""Batch inference with pretrained models."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_finite

# Maps an (n_samples, n_features) matrix of finite values to one prediction per sample.
BatchModel = Callable[[np.ndarray], np.ndarray]


def score(
    df: DataFrame, model: BatchModel | Transformer, features: str, n_features: int
) -> DataFrame:
    """Add a ``prediction`` column by applying a NumPy or MLlib model to the ``features`` array.

    Only arrays of exactly ``n_features`` finite values are scored; other rows get null. An MLlib
    model must use the default ``features`` vector column and ``prediction`` output column.
    """
    values = F.col(features).cast("array<double>")
    if isinstance(model, Transformer):
        return _score_vectors(df, model, values, n_features)
    return _score_batches(df, model, values, n_features)


def _score_vectors(
    df: DataFrame, model: Transformer, values: Column, n_features: int
) -> DataFrame:
    is_valid = (F.size(values) == n_features) & F.forall(values, is_finite)
    model_input = F.when(is_valid, values).otherwise(
        F.array_repeat(F.lit(0.0), n_features)
    )
    vector = array_to_vector(model_input).alias("features")
    features_df = df.select(
        F.struct("*").alias("_row"), is_valid.alias("_usable"), vector
    )
    prediction = F.when(F.col("_usable"), F.col("prediction"))
    return model.transform(features_df).select("_row.*", prediction.alias("prediction"))


def _score_batches(
    df: DataFrame, model: BatchModel, values: Column, n_features: int
) -> DataFrame:
    @F.arrow_udf("double")
    def predict(batch: pa.Array) -> pa.Array:
        is_valid = batch.value_lengths().fill_null(-1).to_numpy() == n_features
        samples = (
            batch.filter(is_valid)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, n_features)
        )
        all_finite = np.isfinite(samples).all(axis=1)
        is_valid[is_valid] = all_finite
        predictions = np.zeros(len(batch))
        if is_valid.any():
            predictions[is_valid] = np.reshape(
                model(samples[all_finite]), is_valid.sum()
            )
        return pa.array(predictions, mask=~is_valid)

    return df.withColumn("prediction", predict(values))


def logistic_model(weights: Sequence[float], intercept: float) -> BatchModel:
    """Build a logistic regression model with the given ``weights`` and ``intercept``."""

    def predict_proba(samples: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, a row-wise sum gives identical results regardless of batching.
        log_odds = (samples * weights).sum(axis=1) + intercept
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-log_odds))

    return predict_proba
