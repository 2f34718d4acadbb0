"""Model diagnostics: feature importance and feature drift."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import ceil_div, is_finite
from tickloom.ml.models import Model
from tickloom.ml.scaling import unpivot_features
from tickloom.operators.quantiles import order_statistics

# Added to every bin count to avoid log(0) for empty bins.
BIN_SMOOTHING = 0.5


def feature_importance(
    model: Model,
    test: DataFrame,
    replacements: Mapping[str, float],
    error_metric: Column,
) -> DataFrame:
    """Measure the increase in ``test`` error when each ``feature`` is set to its replacement value.

    ``error_metric`` is an aggregate expression over the scored rows. All ablated variants of a row
    are scored in one pass, without refitting the model.
    """
    replaced_feature = F.col("_replaced")
    variants = test.withColumn(
        "_replaced", F.explode(F.lit([None, *replacements]))
    ).withColumns(
        {
            name: F.when(replaced_feature == name, value).otherwise(F.col(name))
            for name, value in replacements.items()
        }
    )
    scored = model.transform(variants).groupBy(replaced_feature)
    variant_errors = scored.agg(
        F.count("*").alias("n_test"), error_metric.alias("error")
    )

    def get_ablation_error(feature: str | None) -> Column:
        return F.max(F.when(replaced_feature.eqNullSafe(feature), F.col("error")))

    importances = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(value).alias("replacement"),
            F.coalesce(F.max("n_test"), F.lit(0)).alias("n_test"),
            get_ablation_error(None).alias("base_error"),
            get_ablation_error(name).alias("replaced_error"),
            (get_ablation_error(name) - get_ablation_error(None)).alias("importance"),
        )
        for name, value in replacements.items()
    ]
    return variant_errors.agg(F.array(*importances).alias("findings")).select(
        F.inline("findings")
    )


def _compute_bin_edges(
    train: DataFrame, features: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute equal-frequency bin edges for each feature that has training values."""

    def get_edge_rank(edge: int, n: Column) -> Column:
        return ceil_div(edge * n, n_bins)

    rank_fns = {
        f"edge_{edge}": partial(get_edge_rank, edge) for edge in range(1, n_bins)
    }
    edges = order_statistics(
        unpivot_features(train, features), "value", rank_fns, ["feature"]
    )
    return dict(edges.select("feature", F.array(*rank_fns)).collect())


def feature_drift(
    train: DataFrame, test: DataFrame, features: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (``drift``) from ``train`` to ``test``.

    Uses ``n_bins`` equal-frequency bins fitted on ``train``, plus one bin for missing values.
    """
    edges = _compute_bin_edges(train, features, n_bins)

    def assign_bin(name: str) -> Column:
        n_edges_below = sum(
            (F.col(name) > edge).cast("int") for edge in edges.get(name, [])
        )
        bin_index = F.when(is_finite(name), n_edges_below).otherwise(n_bins)
        return F.struct(F.lit(name).alias("feature"), bin_index.alias("bin"))

    def bin_features(df: DataFrame, in_train: int, in_test: int) -> DataFrame:
        split_flags = [F.lit(in_train).alias("train"), F.lit(in_test).alias("test")]
        return df.select(F.inline(F.array(*map(assign_bin, features))), *split_flags)

    all_bins = train.sparkSession.range(n_bins + 1, numPartitions=1).select(
        F.explode(F.lit(list(features))), "id", F.lit(0), F.lit(0)
    )
    counts = (
        bin_features(train, 1, 0)
        .union(bin_features(test, 0, 1))
        .union(all_bins)
        .groupBy("feature", "bin")
        .agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    )

    def proportion(split: str) -> Column:
        smoothed = F.col(split) + BIN_SMOOTHING
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))

    psi_term = (proportion("test") - proportion("train")) * F.log(
        proportion("test") / proportion("train")
    )
    return (
        counts.withColumn("term", psi_term)
        .groupBy("feature")
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("test").alias("n_test"),
            F.sum("term").alias("drift"),
        )
    )
