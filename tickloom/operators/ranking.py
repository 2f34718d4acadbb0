"""Ranking, ntile bucketing and top-k selection within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName
from tickloom.functions.numeric import pearson, int_div
from tickloom.operators.lookup import join_null_safe
from tickloom.operators.running import WindowFrame, count, with_running_aggregates
from tickloom.operators.slicing import (
    NO_SPLITS,
    estimate_group_sizes,
    find_split_points,
)
from tickloom.operators.spreading import choose_partition_count
from tickloom.session import materialize


def _ntile_bucket(rank: Column, group_size: Column, buckets: int) -> Column:
    """Return the ``ntile`` bucket: sizes differ by at most one, and larger buckets come first."""
    base_size = int_div(group_size, buckets)
    n_large = group_size % buckets
    return (
        F.when(rank <= n_large * (base_size + 1), int_div(rank - 1, base_size + 1) + 1)
        .otherwise(int_div(rank - 1 - n_large, base_size) + 1)
        .cast("int")
    )


def rank_cross_section(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    tiebreak: str = "symbol",
    buckets: int | None = None,
) -> DataFrame:
    """Add each row's 1-based ``rank`` by descending ``column``, and its ``group_size``.

    Ties are broken by ascending ``tiebreak``, which must be unique within a group; nulls rank last.
    If ``buckets`` is set, also add the row's ``ntile(buckets)`` as ``bucket``.
    """
    value = F.col(column)
    measures = {
        "rank": count(WindowFrame.UP_TO),
        "group_size": count(WindowFrame.WHOLE),
    }
    ranked_df = with_running_aggregates(
        df, by, [value.isNull(), -value, tiebreak], measures
    )
    if buckets is None:
        return ranked_df
    return ranked_df.withColumn(
        "bucket", _ntile_bucket(F.col("rank"), F.col("group_size"), buckets)
    )


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number as ``place``.

    Spark keeps only ``k`` rows per group in each task before it shuffles (for ``k`` up to 1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def _correlate_ranks(
    pairs_df: DataFrame, x: str, y: str, by: Sequence[str], all_small: bool = False
) -> DataFrame:
    measures = {"_last": count(WindowFrame.UP_TO), "_ties": count(WindowFrame.PEERS)}
    ranked_df = pairs_df
    for name in (x, y):
        split_points = (
            NO_SPLITS if all_small else find_split_points(pairs_df, by, [name])
        )
        ranked_df = with_running_aggregates(
            ranked_df, by, [name], measures, split_points
        )
        average_rank = F.col("_last") - (F.col("_ties") - 1) / 2
        ranked_df = ranked_df.withColumn(name, average_rank).drop(*measures)
    return ranked_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), pearson(x, y).alias("rank_correlation")
    )


def rank_correlation(
    df: DataFrame, x: str, y: str, by: Sequence[str], unfold: Column | None = None
) -> DataFrame:
    """Compute Spearman's ``rank_correlation`` per group, over the ``n_rows`` with both values.

    Ties get their average rank. The correlation is null if either column is constant.

    ``unfold`` is a generator expression, such as ``inline``, that explodes each row and adds the
    columns missing from ``df``. It runs after the shuffle, so the shared columns are shuffled only
    once. Only groups too large for one task are exploded before the shuffle.
    """

    def extract_pairs(input_df: DataFrame) -> DataFrame:
        exploded_df = input_df if unfold is None else input_df.select("*", unfold)
        return exploded_df.select(*by, x, y).dropna(subset=[x, y])

    partition_cols = [name for name in by if name in df.columns]
    if unfold is None or not partition_cols:
        return _correlate_ranks(materialize(extract_pairs(df)), x, y, by)
    unexploded_df = materialize(df)
    sizes = estimate_group_sizes(extract_pairs(unexploded_df), partition_cols)
    split_points = find_split_points(
        extract_pairs(unexploded_df), partition_cols, [y], sizes
    )

    def correlate_small_groups(input_df: DataFrame) -> DataFrame:
        # Range partitioning keeps tasks balanced even for low-cardinality keys such as dates.
        partitioned_df = input_df.repartitionByRange(
            choose_partition_count(df.sparkSession, sizes.n_rows), *partition_cols
        )
        return _correlate_ranks(extract_pairs(partitioned_df), x, y, by, all_small=True)

    if split_points is NO_SPLITS:
        return correlate_small_groups(unexploded_df)
    hot_keys_df = F.broadcast(split_points.points.select(*partition_cols))
    hot_results_df = _correlate_ranks(
        extract_pairs(
            join_null_safe(unexploded_df, hot_keys_df, partition_cols, "left_semi")
        ),
        x,
        y,
        by,
    )
    return correlate_small_groups(
        join_null_safe(unexploded_df, hot_keys_df, partition_cols, "left_anti")
    ).union(hot_results_df)
