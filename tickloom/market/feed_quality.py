"""Data quality and late-arrival reports for the tick feed."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_time, interval, micros
from tickloom.functions.numeric import sum_or_zero
from tickloom.market.ticks import (
    BAD_PRICE,
    NO_KEY,
    clean_ticks,
    rejection_reason,
    valid_ticks,
)
from tickloom.operators.lookup import LookupTable
from tickloom.operators.quantiles import exact_quantiles
from tickloom.operators.running import WindowFrame, minimum, with_running_aggregates
from tickloom.session import materialize, create_small_df


def build_quality_report(raw_ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count raw ticks by quality category for each arrival date (``received_on``).

    ``n_replays``, ``n_no_key``, ``n_bad_price`` and ``n_clean`` add up to ``n_rows``. The last
    three counts are warnings about suspicious clean ticks, and may overlap.
    """
    received_on = F.to_date("received_at")
    classified = raw_ticks.select(
        "seq",
        "symbol",
        received_on.alias("received_on"),
        rejection_reason().alias("reason"),
        (F.coalesce("volume", F.lit(0)) <= 0).alias("bad_volume"),
        (F.to_date("ts") < received_on).alias("earlier_day"),
    )
    deduplicated = classified.groupBy(classified.columns).agg(
        F.count("*").alias("copies")
    )

    is_clean = F.isnull("reason")
    category_counts = {
        "n_rows": F.sum("copies"),
        "n_replays": F.sum(F.col("copies") - 1),
        "n_no_key": F.count_if(F.col("reason") == NO_KEY),
        "n_bad_price": F.count_if(F.col("reason") == BAD_PRICE),
        "n_clean": F.count_if(is_clean),
    }
    warning_counts = {
        "n_bad_volume": F.count_if(is_clean & F.col("bad_volume")),
        "n_earlier_day": F.count_if(is_clean & F.col("earlier_day")),
    }
    # Pre-aggregate to one row per symbol and day so that heavily traded symbols don't skew the join.
    per_symbol = deduplicated.groupBy("received_on", "symbol").agg(
        *[
            count.alias(name)
            for name, count in (category_counts | warning_counts).items()
        ]
    )
    listed_symbols = instruments.select("symbol", F.lit(True).alias("listed"))
    return (
        per_symbol.join(listed_symbols, "symbol", "left")
        .groupBy("received_on")
        .agg(
            *[F.sum(name).alias(name) for name in category_counts],
            sum_or_zero(F.when(F.isnull("listed"), F.col("n_clean"))).alias(
                "n_unknown_symbol"
            ),
            *[F.sum(name).alias(name) for name in warning_counts],
        )
    )


def _compute_bar_deadlines(
    ticks: DataFrame, delays: Sequence[timedelta], bar_size: timedelta
) -> DataFrame:
    """Find the arrival time of the first tick that would close each bar, per watermark delay."""
    # Bars close only at multiples of this step, so finer differences in event time do not matter.
    step = timedelta(microseconds=math.gcd(*map(micros, [bar_size, *delays])))
    time_buckets = ticks.groupBy(floor_time("ts", step).alias("time"))
    arrivals = materialize(
        time_buckets.agg(F.min("received_at").alias("first_arrival"))
    )
    close_times = (
        arrivals.select(floor_time("time", bar_size).alias("bar_start"))
        .distinct()
        .withColumn("wait", F.explode(F.array(*map(interval, delays))))
        .withColumn("time", F.col("bar_start") + interval(bar_size) + F.col("wait"))
    )
    timeline = arrivals.unionByName(close_times, allowMissingColumns=True)
    with_deadlines = with_running_aggregates(
        timeline, [], ["time"], {"deadline": minimum("first_arrival", WindowFrame.FROM)}
    )
    deadline_exprs = [
        F.min(F.when(F.col("wait") == interval(delay), F.col("deadline")))
        for delay in delays
    ]
    bars = with_deadlines.filter(F.isnotnull("wait")).groupBy("bar_start")
    return bars.agg(F.array(*deadline_exprs).alias("deadlines"))


def audit_late_ticks(
    raw_ticks: DataFrame,
    delays: Sequence[timedelta],
    bar_size: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Count the clean ticks that a stream would drop as late for each watermark delay.

    A tick is late if it arrived strictly after a trade of any symbol whose event time is at least
    the delay past the end of the tick's bar. Each bar therefore has one deadline per delay, so
    ticks are only compared with a small lookup table and never sorted by arrival time.
    """
    ticks = valid_ticks(raw_ticks)
    deadlines = LookupTable(
        _compute_bar_deadlines(ticks, delays, bar_size), ["bar_start"]
    )
    delay_seconds = [delay // timedelta(seconds=1) for delay in delays]
    received_at = F.col("received_at")
    exceeded_delays = [
        F.when(received_at > F.col("deadlines")[i], delay)
        for i, delay in enumerate(delay_seconds)
    ]
    late_stats = (
        deadlines.attach(ticks.withColumn("bar_start", floor_time("ts", bar_size)))
        .filter(received_at > F.array_min("deadlines"))
        .select(
            "seq",
            "symbol",
            "bar_start",
            "volume",
            F.array(*exceeded_delays).alias("missed"),
        )
        .distinct()
        .withColumn("wait_seconds", F.explode(F.array_compact("missed")))
        .groupBy("wait_seconds")
        .agg(
            F.count("*").alias("n_late"),
            F.sum("volume").alias("late_volume"),
            F.count_distinct("symbol", "bar_start").alias("n_bars"),
        )
    )
    n_ticks = ticks.select("seq").distinct().count()
    rows = [(delay, n_ticks) for delay in delay_seconds]
    all_delays = create_small_df(
        ticks.sparkSession, rows, "wait_seconds int, n_ticks bigint"
    )
    return all_delays.join(late_stats, "wait_seconds", "left").fillna(0)


def detect_price_spikes(
    raw_ticks: DataFrame, factor: float = 3.0, min_ticks: int = 5
) -> DataFrame:
    """Return clean ticks at least ``factor`` times above or below the symbol's daily median price.

    A misplaced decimal point passes row-level validation but corrupts a bar's high or low. Days
    with fewer than ``min_ticks`` trades have no robust median and fall back to the symbol's overall
    median. Symbols with fewer than ``min_ticks`` trades in total are skipped.
    """
    trades = materialize(clean_ticks(raw_ticks)).withColumn(
        "trade_date", F.to_date("ts")
    )

    def build_median_lookup(
        df: DataFrame, by: list[str], output_col: str
    ) -> LookupTable:
        eligible_groups = df.groupBy(by).count().filter(F.col("count") >= min_ticks)
        medians = exact_quantiles(df, "price", {output_col: 0.5}, by)
        return LookupTable(medians.join(eligible_groups, by, "semi"), by)

    with_daily_median = build_median_lookup(
        trades, ["symbol", "trade_date"], "of_day"
    ).attach(trades)
    with_medians = build_median_lookup(trades, ["symbol"], "overall").attach(
        with_daily_median
    )
    price_cols = ("price", "median_price")
    return (
        with_medians.withColumn("median_price", F.coalesce("of_day", "overall"))
        .filter(F.greatest(*price_cols) >= factor * F.least(*price_cols))
        .select("seq", "symbol", "ts", *price_cols)
    )
