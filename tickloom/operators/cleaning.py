"""Data cleaning: deduplication, missing value imputation and outlier clipping.

Group statistics are aggregated first and joined back, so no group has to fit in a single task.
They are computed over all input rows; to avoid leaking test data into features, use
``tickloom.ml.scaling``.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import clamp, sample_stddev, finite_or_null, rescale
from tickloom.operators.lookup import LookupTable
from tickloom.operators.quantiles import quantiles


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` (nulls sort lowest).

    ``order_by`` must break all ties between distinct rows. ``count_as`` names an optional output
    column for each key's row count before deduplication.
    """
    value_cols = [name for name in df.columns if name not in keys]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"),
        *count_exprs,
    )
    return latest_df.select(*keys, "_latest.*", *([count_as] if count_as else []))


def impute(
    df: DataFrame,
    columns: Sequence[str],
    strategy: Literal["mean", "median"],
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Replace null, NaN and infinite values with the mean or median of their group.

    They become null if the group has no finite values. ``<column>_filled`` flags imputed values.
    With ``exact=False``, the median is approximate and keeps the column's type.
    """
    if strategy not in ("mean", "median"):
        raise ValueError(f"strategy must be 'mean' or 'median', not {strategy!r}")
    imputed_df = df
    for name in columns:
        value = finite_or_null(name)
        fill_value = F.col("_fill")
        if strategy == "mean":
            stats_df = df.groupBy(*by).agg(F.avg(value).alias("_fill"))
        else:
            stats_df = quantiles(df, name, {"_fill": 0.5}, by, exact)
        is_imputed = value.isNull() & fill_value.isNotNull()
        updates = {name: F.coalesce(value, fill_value), f"{name}_filled": is_imputed}
        imputed_df = (
            LookupTable(stats_df, by)
            .attach(imputed_df)
            .withColumns(updates)
            .drop("_fill")
        )
    return imputed_df


def clip_outliers(
    df: DataFrame,
    column: str,
    lower: float = 0.01,
    upper: float = 0.99,
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Winsorize ``column`` per group, adding ``lower_bound``, ``upper_bound`` and ``clipped``.

    The bounds are the group's ``lower`` and ``upper`` quantiles, and are approximate with
    ``exact=False``. ``clipped`` is null for null and NaN inputs.
    """
    if not 0 <= lower <= upper <= 1:
        raise ValueError("need 0 <= lower <= upper <= 1")
    bounds_df = quantiles(
        df, column, {"lower_bound": lower, "upper_bound": upper}, by, exact
    )
    clipped = F.when(~F.isnan(column), clamp(column, "lower_bound", "upper_bound"))
    return LookupTable(bounds_df, by).attach(df).withColumn("clipped", clipped)


def standardize(
    df: DataFrame, column: str, output: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the z-score within each group as ``output``; it is 0 where all values are equal."""
    value = finite_or_null(column)
    stats_df = df.groupBy(*by).agg(
        F.avg(value).alias("_mean"), sample_stddev(value).alias("_deviation")
    )
    joined_df = LookupTable(stats_df, by).attach(df)
    return joined_df.withColumn(output, rescale(value, "_mean", "_deviation")).drop(
        "_mean", "_deviation"
    )
