"""Partition sizing by row count, for steps whose memory use far exceeds their shuffle size.

Adaptive query execution coalesces shuffle partitions by compressed size, which can give one task
millions of narrow rows. It does not override an explicit partition count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.slicing import SLICE_COLUMN, NO_SPLITS, find_split_points
from tickloom.session import MAX_TASK_ROWS, MIN_SLICE_ROWS


def repartition_by_group(df: DataFrame, by: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition by group into enough partitions for ``n_rows``; small inputs are unchanged."""
    n_partitions = math.ceil(n_rows / MAX_TASK_ROWS.get(df.sparkSession))
    if n_partitions <= 1 or not by:
        return df
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *by
    )


def choose_partition_count(spark: SparkSession, n_rows: float) -> int:
    """Return the session's shuffle partition count, adjusted to avoid tiny or oversized tasks."""
    avg_partition_rows = n_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_rows = min(
        max(avg_partition_rows, MIN_SLICE_ROWS.get(spark)), MAX_TASK_ROWS.get(spark)
    )
    return max(1, math.ceil(n_rows / math.ceil(target_rows)))


def distinct_by_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate into bounded-size partitions, co-locating rows adjacent in a group's ``order``.

    A plain ``distinct`` loses this locality, so a downstream aggregation holds and shuffles a
    partial result for nearly every row. Scans ``df`` up to four times.
    """
    n_rows = df.count()
    if n_rows <= MAX_TASK_ROWS.get(df.sparkSession):
        return df.distinct()
    split_points = find_split_points(df, by, order)
    if split_points is NO_SPLITS:
        return repartition_by_group(df, by, n_rows).distinct()
    # Deduplicate first: a large group may consist of identical rows, which cannot be split.
    sliced_df = split_points.assign(df.distinct(), by, order, "left")
    return repartition_by_group(sliced_df, [*by, SLICE_COLUMN], n_rows).drop(
        SLICE_COLUMN
    )
