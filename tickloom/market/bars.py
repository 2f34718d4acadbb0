"""Aggregate ticks into OHLCV bars and resample bars to longer intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_time, format_interval
from tickloom.functions.numeric import (
    relative_change,
    sample_stddev,
    int_div,
    sum_or_zero,
)
from tickloom.market.ticks import tick_sort_key
from tickloom.operators.ranking import top_k
from tickloom.operators.running import WindowFrame, with_running_aggregates, running_sum

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")


def tick_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``OHLCV`` and ``n_ticks`` from clean ticks."""
    return [
        F.min_by("price", tick_sort_key()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", tick_sort_key()).alias("close"),
        sum_or_zero("volume").alias("volume"),
        F.count("*").alias("n_ticks"),
    ]


def bar_merge_aggregates(
    open_time_column: str, close_time_column: str, *sum_columns: str
) -> list[Column]:
    """Return the aggregate expressions that merge bars: ``OHLCV`` and totals of ``sum_columns``."""
    return [
        F.min_by("open", open_time_column).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", close_time_column).alias("close"),
        *[sum_or_zero(name).alias(name) for name in ("volume", *sum_columns)],
    ]


def build_time_bars(
    ticks: DataFrame, interval: timedelta, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate clean ticks into one bar per symbol and interval, with any ``extra_aggregates``.

    ``ts`` is the inclusive interval start; the end is exclusive. Empty intervals produce no bar.
    """
    grouped = ticks.groupBy("symbol", floor_time("ts", interval).alias("start"))
    return grouped.agg(*tick_aggregates(), *extra_aggregates).withColumnRenamed(
        "start", "ts"
    )


def sliding_stats(
    ticks: DataFrame, window_duration: timedelta, slide_duration: timedelta
) -> DataFrame:
    """Compute statistics of clean ticks per symbol and sliding time window."""
    window_start = F.window(
        "ts", format_interval(window_duration), format_interval(slide_duration)
    )["start"].alias("span_start")
    return ticks.groupBy("symbol", window_start).agg(
        F.count("*").alias("n_ticks"),
        sum_or_zero("volume").alias("volume"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.when(F.count("*") > 1, sample_stddev("price")).alias("stddev_price"),
    )


def daily_bars(ticks: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate clean ticks into a bar per symbol and ``trade_date``, with any ``extra_aggregates``."""
    grouped = ticks.groupBy("symbol", F.to_date("ts").alias("trade_date"))
    return grouped.agg(*tick_aggregates(), *extra_aggregates)


def build_multi_interval_bars(ticks: DataFrame, minutes: Sequence[int]) -> DataFrame:
    """Build bars of several durations (``bar_minutes``) with the ``vwap`` of positive-volume ticks.

    Only the shortest bars are built from ticks. Longer bars are rolled up from them, so every
    duration must be a multiple of the shortest.
    """
    durations = sorted(set(minutes))
    if any(duration % durations[0] for duration in durations):
        raise ValueError("every length must be a multiple of the shortest")
    positive_volume = F.when(F.col("volume") > 0, F.col("volume"))
    vwap_sums = [
        F.sum(positive_volume * F.col("price")).alias("turnover"),
        F.sum(positive_volume).alias("traded"),
    ]
    intervals = [
        F.struct(
            F.lit(duration).alias("bar_minutes"),
            floor_time("ts", timedelta(minutes=duration)).alias("start"),
        )
        for duration in durations
    ]
    vwap = F.try_divide(F.sum("turnover"), F.sum("traded")).alias("vwap")
    return (
        build_time_bars(ticks, timedelta(minutes=durations[0]), *vwap_sums)
        # Bars per symbol are bounded by the time range. Shuffle once, before exploding by duration.
        .repartition("symbol")
        .select("*", F.inline(F.array(*intervals)))
        .groupBy("bar_minutes", "symbol", "start")
        .agg(*bar_merge_aggregates("ts", "ts", "n_ticks"), vwap)
        .withColumnRenamed("start", "ts")
    )


def build_volume_bars(ticks: DataFrame, per_day: int) -> DataFrame:
    """Split each symbol's day into up to ``per_day`` bars of roughly equal positive volume.

    Trades are never split. Each is assigned to the ``bar`` containing its first unit of volume, so
    a very large trade leaves gaps in the bar numbers.
    """
    partition_keys = ["symbol", "trade_date"]
    trades = ticks.filter(F.col("volume") > 0).withColumn("trade_date", F.to_date("ts"))
    aggregates = {
        "reached": running_sum("volume", WindowFrame.UP_TO),
        "whole": running_sum("volume", WindowFrame.WHOLE),
    }
    bar_number = (
        int_div((F.col("reached") - F.col("volume")) * per_day, F.col("whole")) + 1
    )
    return (
        with_running_aggregates(trades, partition_keys, ["ts", "seq"], aggregates)
        .groupBy(*partition_keys, bar_number.cast("int").alias("bar"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *tick_aggregates()
        )
    )


def resample(daily: DataFrame, periods: Sequence[str] = ("week", "month")) -> DataFrame:
    """Resample daily bars by calendar ``period`` (week starting Monday, month, quarter or year)."""
    period_starts = [
        F.struct(
            F.lit(period).alias("period"),
            F.trunc("trade_date", period).alias("period_start"),
        )
        for period in periods
    ]
    return (
        daily.select("*", F.inline(F.array(*period_starts)))
        .groupBy("period", "symbol", "period_start")
        .agg(
            *bar_merge_aggregates("trade_date", "trade_date"),
            F.count("*").alias("n_days")
        )
    )


def realized_volatility(intraday_bars: DataFrame) -> DataFrame:
    """Compute the root sum of squared close-to-close log returns per symbol and day."""
    partition_keys = ("symbol", "trade_date")
    prev_close = F.lag("close").over(Window.partitionBy(*partition_keys).orderBy("ts"))
    log_return = F.col("move")
    return (
        intraday_bars.withColumn("trade_date", F.to_date("ts"))
        .withColumn("move", F.log(F.col("close") / prev_close))
        .groupBy(*partition_keys)
        .agg(
            F.count(log_return).alias("n_returns"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def top_movers(intraday_bars: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` gainers and top ``k`` losers per bar time by open-to-close return."""
    bar_return = F.col("move")
    movers = (
        intraday_bars.withColumn("move", relative_change("close", "open"))
        .filter(bar_return != 0)
        .withColumn("direction", F.when(bar_return > 0, "up").otherwise("down"))
    )
    ranked = top_k(movers, ["ts", "direction"], [F.abs(bar_return).desc(), "symbol"], k)
    return ranked.select("ts", "direction", "place", "symbol", "move", "n_ticks")
