"""Per-symbol aggregations over event-time windows, emitted once each window closes.

A window closes when the latest trade across all symbols is ``wait`` past its end. Its ticks are
buffered in the checkpoint directory until then, and are aggregated by the batch operators.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import from_micros, micros, to_micros
from tickloom.market.bars import build_time_bars, sliding_stats
from tickloom.market.bursts import merge_bursts, ticks_to_bursts
from tickloom.market.ticks import TICK_SCHEMA, valid_ticks
from tickloom.operators.spreading import distinct_by_group
from tickloom.session import materialize
from tickloom.streaming.horizon import HorizonJob, HorizonResult
from tickloom.streaming.runner import read_stream

BAR_SCHEMA = """
    symbol string, ts timestamp_ntz, open double, high double, low double, close double,
    volume bigint, n_ticks bigint"""
WINDOW_STATS_SCHEMA = """
    symbol string, span_start timestamp_ntz, n_ticks bigint, volume bigint, mean_price double,
    min_price double, max_price double, stddev_price double"""
BURST_SCHEMA = """
    symbol string, first_ts timestamp_ntz, last_ts timestamp_ntz, first_price double,
    last_price double, n_ticks bigint, volume bigint"""


def _read_ticks(spark: SparkSession, path: str) -> DataFrame:
    return valid_ticks(read_stream(spark, path, "trade_ticks")).select(*TICK_SCHEMA)


def _create_window_job(
    aggregate: Callable[[DataFrame], DataFrame],
    start: str,
    length: timedelta,
    step: timedelta,
) -> HorizonJob:
    """Create a job that emits the windows computed by ``aggregate`` as they close.

    Windows have duration ``length`` and slide by ``step``. ``start`` names the window start column.
    """

    def first_open_start(horizon: int) -> int:
        return ((horizon - micros(length)) // micros(step) + 1) * micros(step)

    def close_windows(
        ticks: DataFrame, prev_horizon: int, horizon: int
    ) -> HorizonResult:
        is_ready = to_micros(start).between(
            first_open_start(prev_horizon), first_open_start(horizon) - 1
        )
        deduplicated = distinct_by_group(ticks, ["symbol"], ["ts", "seq"])
        return HorizonResult(aggregate(deduplicated).filter(is_ready))

    return HorizonJob(
        close_windows, needed_from=first_open_start, key=[start, "symbol"]
    )


def stream_bars(
    spark: SparkSession,
    ticks: str,
    output: str,
    checkpoint: str,
    interval: timedelta = timedelta(minutes=1),
    wait: timedelta = timedelta(hours=1),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate a tick stream into OHLCV bars and append each completed bar to ``output``.

    Ticks that arrive after their bar has been emitted are dropped.
    """
    job = _create_window_job(
        lambda df: build_time_bars(df, interval), "ts", interval, interval
    )
    return job.start(_read_ticks(spark, ticks), wait, output, checkpoint, every)


def stream_sliding_stats(
    spark: SparkSession,
    ticks: str,
    output: str,
    checkpoint: str,
    length: timedelta = timedelta(minutes=30),
    step: timedelta = timedelta(minutes=10),
    wait: timedelta = timedelta(hours=1),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append per-symbol price statistics over sliding windows of a tick stream to ``output``.

    A late tick contributes only to windows that have not been emitted yet.
    """
    job = _create_window_job(
        lambda df: sliding_stats(df, length, step), "span_start", length, step
    )
    return job.start(_read_ticks(spark, ticks), wait, output, checkpoint, every)


def stream_trade_bursts(
    spark: SparkSession,
    ticks: str,
    output: str,
    checkpoint: str,
    gap: timedelta = timedelta(minutes=1),
    wait: timedelta = timedelta(hours=1),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each symbol's closed trade bursts (session windows) to ``output``.

    A burst closes after more than ``gap`` of inactivity. Ticks less than ``wait`` late may still
    extend or merge bursts; later ones are dropped. The finalised part of an open burst is carried
    forward as a single state row, regardless of its duration.
    """

    def close_bursts(df: DataFrame, _: int, horizon: int) -> HorizonResult:
        bursts = materialize(merge_bursts(df.drop("ts").distinct(), gap))
        is_closed = to_micros("last_ts") + micros(gap) <= horizon
        open_bursts = bursts.filter(~is_closed).withColumn(
            "ts", from_micros(F.lit(horizon + 1))
        )
        return HorizonResult(
            bursts.filter(is_closed).drop("first_seq", "last_seq"), open_bursts
        )

    job = HorizonJob(
        close_bursts, needed_from=lambda horizon: horizon + 1, key=["last_ts", "symbol"]
    )
    tick_bursts = ticks_to_bursts(_read_ticks(spark, ticks)).withColumn(
        "ts", F.col("last_ts")
    )
    return job.start(tick_bursts, wait, output, checkpoint, every)
