"""Overlapping time buckets for time series operations with a short lookback.

Each bucket also includes the trailing rows of the previous one, so it can be processed
independently. This distributes a hot key across many tasks, and only the rows near a boundary are
shuffled twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import to_micros

TIME_BUCKET_COLUMN = "_stretch"
# About one row in this many is duplicated. Wider buckets duplicate less but make larger groups.
SPANS_PER_TIME_BUCKET = 16


def explode_time_buckets(
    df: DataFrame, on: str, bucket_width: Column, overlap: Column
) -> DataFrame:
    """Replicate each row into every time bucket that intersects ``[time, time + overlap]``.

    ``TIME_BUCKET_COLUMN`` holds the bucket start. Like ``bucket_width`` and ``overlap``, it is in
    microseconds. A row with a null timestamp is emitted once, with a null bucket.
    """
    time = F.col("_time")
    first_bucket, last_bucket = (
        ts - F.pmod(ts, bucket_width) for ts in (time, time + overlap)
    )
    bucket_starts = F.explode_outer(F.sequence(first_bucket, last_bucket, bucket_width))
    return (
        df.withColumn("_time", to_micros(on))
        .withColumn(TIME_BUCKET_COLUMN, bucket_starts)
        .drop("_time")
    )
