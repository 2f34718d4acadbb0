"""Exact Shapley values: each feature's contribution to a prediction relative to a baseline."""

from collections.abc import Mapping
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import finite_or_null
from tickloom.ml.models import Regressor

# Cost is exponential: each row is scored once for every subset of the features.
MAX_FEATURES = 12


def impute_with_baselines(df: DataFrame, baselines: Mapping[str, float]) -> DataFrame:
    """Replace each feature's null and non-finite values with its baseline."""
    imputed = {
        name: F.coalesce(finite_or_null(name), F.lit(value))
        for name, value in baselines.items()
    }
    return df.withColumns(imputed)


def _weights(feature_index: int, n_features: int) -> list[float]:
    """Return one feature's signed Shapley weight for each subset, indexed by bitmask."""
    weights = []
    for subset in range(2**n_features):
        is_member = subset >> feature_index & 1
        denominator = n_features * comb(n_features - 1, subset.bit_count() - is_member)
        weights.append((1 if is_member else -1) / denominator)
    return weights


def shapley_values(
    model: Regressor, df: DataFrame, key: str, baselines: Mapping[str, float]
) -> DataFrame:
    """Return the ``feature_value`` and ``contribution`` for each unique ``key`` and ``feature``.

    A contribution is the change in prediction when the feature moves from its baseline to its
    actual value, averaged over all feature permutations. An input row's contributions sum to
    ``prediction - base_value``, and a missing feature contributes zero.
    """
    features = list(baselines)
    subset = F.col("_subset")
    prediction = F.col("prediction")
    if len(features) > MAX_FEATURES:
        raise ValueError(f"exact values are for up to {MAX_FEATURES} features")
    full_mask = 2 ** len(features) - 1
    masked_features = {
        name: F.when(F.bit_get(subset, F.lit(i)) == 1, F.col(name)).otherwise(
            baselines[name]
        )
        for i, name in enumerate(features)
    }
    variants = impute_with_baselines(df.select(key, *features), baselines).withColumn(
        "_subset", F.explode(F.sequence(F.lit(0), F.lit(full_mask)))
    )
    contributions = [
        F.struct(
            F.lit(name).alias("feature"),
            F.max_by(name, subset).alias("feature_value"),
            F.sum(prediction * F.lit(_weights(i, len(features)))[subset]).alias(
                "contribution"
            ),
        )
        for i, name in enumerate(features)
    ]
    # A row's variants share a partition, so partial aggregation sums them before the shuffle.
    scored = model.transform(variants.withColumns(masked_features)).groupBy(key)
    return scored.agg(
        F.array(*contributions).alias("explained"),
        F.min_by("prediction", subset).alias("base_value"),
        F.max_by("prediction", subset).alias("prediction"),
    ).select(key, F.inline("explained"), "base_value", "prediction")
