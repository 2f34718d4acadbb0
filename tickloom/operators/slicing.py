"""Range partitioning of groups that are too large for one task into ordered slices.

Split points are sampled from the data, so they adapt to skew: a burst, a frequent value or a hot
key gets as many slices as it needs. They affect only how work is distributed, never the results.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.operators.lookup import join_null_safe
from tickloom.session import MIN_SLICE_ROWS, materialize

logger = logging.getLogger(__name__)

SLICE_COLUMN = "_slice"
# Caps the total number of split points across all groups, which also bounds the broadcast size.
MAX_SPLIT_POINTS = 100_000
SAMPLES_PER_SLICE = 32
SLICES_PER_PARTITION = 4


def _sort_key(order: Sequence[ColumnOrName]) -> Column:
    return F.struct(
        *[to_column(column).alias(f"part_{i}") for i, column in enumerate(order)]
    )


@dataclass(frozen=True)
class SplitPoints:
    """Sorted split ``points``, one row per large group; ``most`` is the maximum count per group."""

    points: DataFrame | None
    most: int

    def assign(
        self, df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], how: str
    ) -> DataFrame:
        """Add ``SLICE_COLUMN``, a slice ID that increases with the sort key within each group.

        Even-numbered slices lie between split points. An odd-numbered slice holds the rows equal
        to one split point, and is the only kind that can be large. Rows in groups without split
        points get slice 0 if ``how`` is ``left`` and are dropped if it is ``inner``.
        """
        if by:
            search_df = join_null_safe(df, F.broadcast(self.points), by, how)
        else:
            search_df = df.withColumn("_points", self.points.scalar())
        search_df = search_df.withColumns(
            {"_key": _sort_key(order), "_below": F.lit(0)}
        )
        key, n_below = F.col("_key"), F.col("_below")
        # Binary search for the number of split points below the key, one projection per step.
        for power in reversed(range(self.most.bit_length())):
            is_below_key = F.get("_points", n_below + (2**power - 1)) < key
            search_df = search_df.withColumn(
                "_below", n_below + F.when(is_below_key, 2**power).otherwise(0)
            )
        is_split_point = F.get("_points", n_below).eqNullSafe(key)
        return search_df.select(
            *df.columns, (2 * n_below + is_split_point.cast("int")).alias(SLICE_COLUMN)
        )

    def slices(self, by: Sequence[str]) -> DataFrame:
        """Return one row per ``SLICE_COLUMN`` value for every group that has split points."""
        slice_ids = F.sequence(F.lit(0), 2 * F.size("_points"))
        return self.points.select(*by, F.explode(slice_ids).alias(SLICE_COLUMN))


NO_SPLITS = SplitPoints(points=None, most=0)


@dataclass(frozen=True)
class GroupSizes:
    """Estimated row counts per group (``_rows`` in ``groups``), with their total and maximum."""

    groups: DataFrame
    n_rows: float
    largest: float


def estimate_group_sizes(
    df: DataFrame, by: Sequence[str], keep: bool = False
) -> GroupSizes:
    """Estimate group sizes from a sample, which may miss small groups.

    With ``keep=True``, the counts are materialised for reuse without rescanning ``df``.
    """
    fraction = min(1.0, SAMPLES_PER_SLICE / MIN_SLICE_ROWS.get(df.sparkSession))
    sample_df = df.select(*by).sample(fraction, seed=0)
    sizes_df = sample_df.groupBy(*by).agg((F.count("*") / fraction).alias("_rows"))
    if keep:
        sizes_df = materialize(sizes_df)
    n_rows, max_group_rows = sizes_df.agg(F.sum("_rows"), F.max("_rows")).first()
    return GroupSizes(sizes_df, n_rows or 0, max_group_rows or 0)


def find_split_points(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    sizes: GroupSizes | None = None,
) -> SplitPoints:
    """Choose split points for the large groups in ``df``; return ``NO_SPLITS`` if there are none.

    Scans ``df`` once or twice. The split points also suit any table with a similar key
    distribution, so they can be computed on raw rows that are cheap to scan and applied to cleaned
    ones. Passing ``sizes`` from :func:`estimate_group_sizes` skips the first scan.
    """
    keys_df = df.select(*by, _sort_key(order).alias("_key"))
    min_rows = MIN_SLICE_ROWS.get(df.sparkSession)
    sizes = sizes or estimate_group_sizes(df, by)
    n_rows = sizes.n_rows
    max_group_rows = sizes.largest
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Splitting costs two extra passes, so only do it if a group exceeds the average partition size.
    if not n_rows or max_group_rows < max(2 * min_rows, n_rows / n_partitions):
        return NO_SPLITS

    rows_per_slice = max(
        min_rows,
        n_rows / min(SLICES_PER_PARTITION * n_partitions, MAX_SPLIT_POINTS // 2),
    )
    logger.info(
        "cutting groups of up to %.0f rows into slices of %.0f",
        max_group_rows,
        rows_per_slice,
    )
    stride = int(min(SAMPLES_PER_SLICE, rows_per_slice))
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("_key"))
    sample_df = keys_df.sample(stride / rows_per_slice, seed=0).withColumn(
        "_position", row_number
    )
    points_df = materialize(
        sample_df.filter(F.col("_position") % stride == 0)
        .limit(MAX_SPLIT_POINTS)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_set("_key")).alias("_points"))
    )
    max_points = points_df.agg(F.max(F.size("_points"))).first()[0]
    return SplitPoints(points_df, max_points) if max_points else NO_SPLITS
