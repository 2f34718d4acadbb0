"""Sessionize each symbol's trades into bursts separated by inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_time, interval

FIRST = ("first_ts", "first_seq", "first_price")
LAST = ("last_ts", "last_seq", "last_price")


def ticks_to_bursts(ticks: DataFrame) -> DataFrame:
    """Convert each tick to a one-tick burst with ``FIRST`` and ``LAST`` columns, count and volume."""
    boundary_columns = [
        F.col(name.partition("_")[2]).alias(name) for name in (*FIRST, *LAST)
    ]
    volume = F.coalesce("volume", F.lit(0)).alias("volume")
    return ticks.select(
        "symbol", *boundary_columns, F.lit(1).cast("bigint").alias("n_ticks"), volume
    )


def merge_bursts(bursts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each symbol's consecutive bursts that are at most ``max_gap`` apart.

    Bursts ending in the same ``max_gap``-sized time bucket always merge. Pre-aggregating them
    bounds the per-symbol sort by the number of buckets rather than the number of trades.
    """
    partial_bursts = _aggregate_bursts(
        bursts.groupBy("symbol", floor_time("last_ts", max_gap))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("last_ts")
    is_new_burst = F.col("first_ts") > F.lag("last_ts").over(symbol_window) + interval(
        max_gap
    )
    flagged = partial_bursts.withColumn("is_new", is_new_burst)
    with_burst_ids = flagged.withColumn(
        "number", F.count_if("is_new").over(symbol_window)
    )
    return _aggregate_bursts(with_burst_ids.groupBy("symbol", "number"))


def _aggregate_bursts(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.min(F.struct(*FIRST)).alias("first"),
        F.max(F.struct(*LAST)).alias("last"),
        *[F.sum(name).alias(name) for name in ("n_ticks", "volume")],
    ).select("symbol", "first.*", "last.*", "n_ticks", "volume")
