"""Grouped aggregations, pivots, histograms and correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.functions.numeric import clamp, finite_or_null, pearson


def summarize(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column],
    totals: Literal["rollup", "cube"] | None = None,
) -> DataFrame:
    """Aggregate per group, optionally with subtotals.

    With ``totals``, ``subtotal_id`` is a bitmask with one bit per ``by`` column (the last is least
    significant), set when that column is rolled up. It distinguishes subtotal rows from groups
    with a null key.
    """
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    if totals is None:
        return df.groupBy(*by).agg(*agg_exprs)
    if totals not in ("rollup", "cube"):
        raise ValueError(f"totals must be 'rollup' or 'cube', not {totals!r}")
    grouped = df.rollup(*by) if totals == "rollup" else df.cube(*by)
    summary_df = grouped.agg(
        F.grouping_id().cast("int").alias("subtotal_id"), *agg_exprs
    )
    return summary_df.select("subtotal_id", *by, *measures)


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    column_names: Mapping[object, str],
    measure: Column,
) -> DataFrame:
    """Pivot on ``column``, aggregating ``measure`` into one row per ``index``.

    ``column_names`` maps each pivot value to its output column, so the schema never depends on the
    data. Cells with no input rows are null.
    """
    pivoted_df = df.groupBy(*index).pivot(column, list(column_names)).agg(measure)
    return pivoted_df.toDF(*index, *column_names.values())


def histogram(
    df: DataFrame, value: ColumnOrName, low: float, high: float, bins: int
) -> DataFrame:
    """Count rows (``n_rows``) in equal-width, half-open bins ``[lower_edge, upper_edge)``.

    Bin 0 holds values below ``low`` and bin ``bins + 1`` holds values at or above ``high``. Empty
    bins are included. Null and NaN values are ignored.
    """
    if bins < 1 or not low < high:
        raise ValueError("need at least one bin and low < high")
    width = (high - low) / bins
    x = F.col("value")
    approx_bin = F.col("guess")
    bin_col = F.col("bin")

    def upper_edge(bin_index: Column) -> Column:
        inner_edge = F.when(bin_index.between(0, bins - 1), low + bin_index * width)
        return inner_edge.when(bin_index == bins, float(high))

    values_df = df.select(to_column(value).cast("double").alias("value")).dropna()
    approx_bins_df = values_df.withColumn(
        "guess", F.floor(clamp((x - low) / width + 1, F.lit(0), F.lit(bins + 1)))
    )
    # Floating-point division can put a value near an edge in the wrong bin, so check the edges.
    corrected_bin = F.when(x >= upper_edge(approx_bin), approx_bin + 1).when(
        x < upper_edge(approx_bin - 1), approx_bin - 1
    )
    binned_df = approx_bins_df.select(
        corrected_bin.otherwise(approx_bin).alias("bin"), F.lit(1).alias("n_rows")
    )
    all_bins_df = df.sparkSession.range(bins + 2, numPartitions=1).select(
        "id", F.lit(0)
    )
    counts_df = (
        binned_df.union(all_bins_df).groupBy("bin").agg(F.sum("n_rows").alias("n_rows"))
    )
    return counts_df.select(
        bin_col.cast("int"),
        upper_edge(bin_col - 1).alias("lower_edge"),
        upper_edge(bin_col).alias("upper_edge"),
        "n_rows",
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair, over the ``n_rows`` where both are finite.

    ``col_a`` sorts before ``col_b``. ``r`` is null if either column is constant in those rows.
    """
    column_pairs = list(combinations(sorted(columns), 2))
    values_df = df.select(
        *[finite_or_null(name).cast("double").alias(name) for name in columns]
    )
    # An all-null row ensures every column pair appears in the output, even for empty input.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(None) for _ in columns]
    )
    pairs = F.array(
        *[F.struct(F.col(a).alias("x"), F.col(b).alias("y")) for a, b in column_pairs]
    )
    pairs_df = values_df.union(null_row_df).select(
        F.posexplode(pairs).alias("number", "pair")
    )
    x, y = F.col("pair.x"), F.col("pair.y")
    masked_pairs_df = pairs_df.select(
        "number",
        F.when(y.isNotNull(), x).alias("x"),
        F.when(x.isNotNull(), y).alias("y"),
    )
    correlations_df = masked_pairs_df.groupBy("number").agg(
        F.count("x").alias("n_rows"), pearson("x", "y").alias("r")
    )
    return correlations_df.select(
        F.get(F.lit([a for a, _ in column_pairs]), "number").alias("col_a"),
        F.get(F.lit([b for _, b in column_pairs]), "number").alias("col_b"),
        "n_rows",
        "r",
    )
