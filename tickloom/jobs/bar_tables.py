"""Jobs that build daily bar tables from raw ticks, either in full or incrementally."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import start_of_day
from tickloom.market.bars import daily_bars, bar_merge_aggregates
from tickloom.market.indicators import rolling_stats
from tickloom.market.prices import DAILY_KEYS, past_return
from tickloom.market.ticks import clean_ticks, tick_order
from tickloom.sources.catalog import read_raw
from tickloom.sources.files import write_and_read_back
from tickloom.sources.versioned import VersionedTable

# Each bar stores its first and last tick so that late-arriving ticks can update its open or close.
REFRESHED_BAR_SCHEMA = """
    symbol string, trade_date date, open double, high double, low double, close double,
    volume bigint, n_ticks bigint, n_deliveries bigint, last_delivery date,
    first_tick struct<ts: timestamp_ntz, seq: bigint>,
    last_tick struct<ts: timestamp_ntz, seq: bigint>"""


def build_daily_bars(
    spark: SparkSession, ticks: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Write daily bars with returns and a five-day moving average close, partitioned by date."""
    bars = daily_bars(clean_ticks(read_raw(spark, ticks, "trade_ticks"), "volume"))
    enriched = rolling_stats(bars, "close", 5).select(
        *bars.columns,
        past_return().alias("daily_return"),
        F.col("mean_5").alias("avg_close_5"),
    )
    return write_and_read_back(
        enriched, output, partition_by=["trade_date"], overwrite=overwrite
    )


def refresh_daily_bars(
    spark: SparkSession, ticks: str, table: str, through: date
) -> DataFrame:
    """Upsert unprocessed deliveries into a daily bar table and return its rows.

    A delivery is all ticks received on one day; ``through`` is the last complete delivery date.
    Late-arriving ticks update the bar for their trade date. Bars and processed delivery dates are
    committed atomically, so retrying an interrupted run never double-counts a delivery.
    """
    bar_table = VersionedTable(
        spark, table, REFRESHED_BAR_SCHEMA, partition_by="trade_date"
    )
    applied_dates = [
        date.fromisoformat(day) for day in bar_table.progress.get("deliveries", [])
    ]
    pending = (
        _exclude_received_dates(read_raw(spark, ticks, "trade_ticks"), applied_dates)
        .filter(F.col("received_at") < start_of_day(through + timedelta(days=1)))
        .withColumn("delivery", F.to_date("received_at"))
    )

    if new_dates := [
        row.delivery for row in pending.select("delivery").distinct().collect()
    ]:
        changes = daily_bars(
            clean_ticks(pending, "volume", "delivery"),
            F.size(F.collect_set("delivery")).cast("bigint").alias("n_deliveries"),
            F.max("delivery").alias("last_delivery"),
            F.min(tick_order()).alias("first_tick"),
            F.max(tick_order()).alias("last_tick"),
        )
        all_dates = sorted(day.isoformat() for day in applied_dates + new_dates)
        bar_table.upsert(changes, _merge_bars, progress={"deliveries": all_dates})
    return bar_table.read().drop("first_tick", "last_tick")


def _exclude_received_dates(ticks: DataFrame, days: Sequence[date]) -> DataFrame:
    """Exclude ticks received on ``days``, using range predicates so the scan can skip old files."""
    starts = set(days)
    ends = {day + timedelta(days=1) for day in days}
    received_at = F.col("received_at")
    for start, end in zip(sorted(starts - ends), sorted(ends - starts)):
        ticks = ticks.filter(
            (received_at < start_of_day(start)) | (received_at >= start_of_day(end))
        )
    return ticks


def _merge_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*DAILY_KEYS).agg(
        *bar_merge_aggregates("first_tick", "last_tick", "n_ticks", "n_deliveries"),
        F.max("last_delivery").alias("last_delivery"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    )
