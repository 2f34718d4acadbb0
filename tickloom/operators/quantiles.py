"""Per-group quantiles, either exact (without holding a group in memory) or sketch-based."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_finite
from tickloom.operators.running import WindowFrame, with_running_aggregates, running_sum

# Approximate quantiles have a relative rank error of about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def order_statistics(
    df: DataFrame,
    column: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the values at the given ranks among each group's sorted finite values.

    Each function in ``rank_fns`` maps the group's value count to a 1-based rank. The count is
    also returned as ``n_values``. Groups with no finite values are omitted.

    Spark's ``percentile`` collects a group's distinct values in one task. This function instead
    counts the occurrences of each value and locates the ranks with a cumulative count.
    """
    values_df = df.filter(is_finite(column)).select(*by, F.col(column).alias("_value"))
    counts_df = values_df.groupBy(*by, "_value").agg(F.count("*").alias("_count"))
    measures = {
        "_reached": running_sum("_count", WindowFrame.UP_TO),
        "_size": running_sum("_count", WindowFrame.WHOLE),
    }
    cumulative_df = with_running_aggregates(counts_df, by, ["_value"], measures)
    return cumulative_df.groupBy(*by).agg(
        F.max("_size").alias("n_values"),
        *[
            F.min(
                F.when(F.col("_reached") >= rank_fn(F.col("_size")), F.col("_value"))
            ).alias(name)
            for name, rank_fn in rank_fns.items()
        ],
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one column per probability ``p``, interpolated at 0-based index ``p * (n - 1)``."""

    def compute_rank(
        round_fn: Callable[[Column], Column], p: float, n: Column
    ) -> Column:
        return round_fn(p * (n - 1)) + 1

    rank_fns, quantile_exprs = {}, []
    for name, p in probabilities.items():
        rank_fns[f"_below_{name}"] = partial(compute_rank, F.floor, p)
        rank_fns[f"_above_{name}"] = partial(compute_rank, F.ceil, p)
        lower, upper = (
            F.col(f"_{side}_{name}").cast("double") for side in ("below", "above")
        )
        fraction = (p * (F.col("n_values") - 1)) % 1
        quantile_exprs.append((lower + (upper - lower) * fraction).alias(name))
    return order_statistics(df, column, rank_fns, by).select(*by, *quantile_exprs)


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Compute quantiles of the finite values, with a row per group and a column per probability.

    With ``exact=False``, they are approximated in a single pass using a mergeable sketch, and each
    is a value that occurs in the group.
    """
    if exact:
        return exact_quantiles(df, column, probabilities, by)
    approx_quantiles = F.percentile_approx(
        column, list(probabilities.values()), SKETCH_ACCURACY
    )
    grouped = df.filter(is_finite(column)).groupBy(*by)
    return grouped.agg(
        *[approx_quantiles[i].alias(name) for i, name in enumerate(probabilities)]
    )
