"""Execution quality metrics that compare trades with prevailing quotes and recent trading."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import micros, to_micros
from tickloom.functions.numeric import sum_or_zero
from tickloom.market.ticks import clean_ticks, trade_value, valid_quotes
from tickloom.operators.asof import asof_join
from tickloom.operators.running import WindowFrame, minimum, with_running_aggregates
from tickloom.operators.slicing import find_split_points
from tickloom.operators.stretches import (
    SPANS_PER_TIME_BUCKET,
    TIME_BUCKET_COLUMN,
    explode_time_buckets,
)
from tickloom.operators.trailing import trailing_sums

BASIS_POINTS = 10_000
QUOTE_COLUMNS = ("quote_id", "bid", "ask")


def _bucket_trades_and_quotes(events: DataFrame, max_age: timedelta) -> DataFrame:
    """Add ``TIME_BUCKET_COLUMN``, replicating each quote to every bucket where it may apply."""
    max_age_micros = max(micros(max_age), 1)
    validity_micros = F.when(F.isnotnull("bid"), max_age_micros).otherwise(0)
    return explode_time_buckets(
        events, "ts", F.lit(SPANS_PER_TIME_BUCKET * max_age_micros), validity_micros
    )


def match_quotes(
    raw_ticks: DataFrame,
    raw_quotes: DataFrame | None,
    max_age: timedelta,
    *extra_columns: str,
) -> DataFrame:
    """As-of join each clean tick to the prevailing valid quote, keeping its ``extra_columns``.

    ``quote_ts``, ``quote_id``, ``bid`` and ``ask`` are null if no quote is at most ``max_age`` old.

    If ``raw_quotes`` is None, ``raw_ticks`` must be a union of ticks and valid quotes, each with
    nulls in the other's columns. Streaming micro-batches have this layout, and splitting one would
    scan it twice.
    """
    join_quotes = partial(
        asof_join,
        on="ts",
        tiebreak=["quote_id"],
        tolerance=max_age,
        matched_on="quote_ts",
    )
    if raw_quotes is None:
        events = _bucket_trades_and_quotes(raw_ticks, max_age)
        join_keys = ["symbol", TIME_BUCKET_COLUMN]
        matched = join_quotes(
            events,
            QUOTE_COLUMNS,
            join_keys,
            cuts=find_split_points(events, join_keys, ["ts"]),
        )
        # A replayed tick matches the same quote as its original, so deduplication can run after
        # the join, on only the trades the caller keeps. Rebalancing moves that work out of the
        # tasks that already hold a sort.
        return clean_ticks(
            matched.hint("rebalance", *join_keys),
            *extra_columns,
            "quote_ts",
            *QUOTE_COLUMNS,
        )

    quotes = valid_quotes(raw_quotes).select("symbol", "ts", *QUOTE_COLUMNS)
    event_times = (
        raw_ticks.select("symbol", "ts")
        .union(raw_quotes.select("symbol", "ts"))
        .dropna()
    )
    split_points = find_split_points(event_times, ["symbol"], ["ts"])
    return join_quotes(
        clean_ticks(raw_ticks, *extra_columns), quotes, ["symbol"], cuts=split_points
    )


def effective_spreads(
    raw_ticks: DataFrame, raw_quotes: DataFrame, max_age: timedelta
) -> DataFrame:
    """Compute spreads and order flow imbalance per symbol and day from positive-volume trades.

    ``quoted_bp`` is the bid-ask spread and ``effective_bp`` is twice the distance from the trade
    price to the midpoint, both volume-weighted. ``net_volume`` is buy volume minus sell volume.
    """
    price, volume, bid, ask, side = map(
        F.col, ("price", "volume", "bid", "ask", "side")
    )
    trades = match_quotes(
        raw_ticks.filter(volume > 0), raw_quotes, max_age, "volume", "side"
    )
    mid = (bid + ask) / 2

    def weighted_mean_bp(spread: Column) -> Column:
        matched_volume = F.sum(F.when(bid.isNotNull(), volume))
        return F.sum(BASIS_POINTS * spread / mid * volume) / matched_volume

    return trades.groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(
        F.count("*").alias("n_ticks"),
        F.count(bid).alias("n_matched"),
        weighted_mean_bp(ask - bid).alias("quoted_bp"),
        weighted_mean_bp(2 * F.abs(price - mid)).alias("effective_bp"),
        sum_or_zero(F.when(side == "B", volume).when(side == "S", -volume)).alias(
            "net_volume"
        ),
    )


def time_weighted_spreads(raw_quotes: DataFrame, max_age: timedelta) -> DataFrame:
    """Compute the time-weighted spread (``spread_bp``) and total quoted time per symbol and day.

    Each quote is weighted by the time until the next valid quote, capped at ``max_age``. Unlike
    spreads measured at trade times, this also covers periods with no trades.
    """
    spread = (
        BASIS_POINTS
        * (F.col("ask") - F.col("bid"))
        / ((F.col("bid") + F.col("ask")) / 2)
    )
    quotes_by_ts = valid_quotes(raw_quotes).groupBy("symbol", "ts")
    latest_quotes = quotes_by_ts.agg(F.max_by(spread, "quote_id").alias("spread"))
    ts_micros = to_micros("ts")
    with_next_ts = with_running_aggregates(
        latest_quotes,
        ["symbol"],
        [ts_micros],
        {"replaced": minimum(ts_micros, WindowFrame.AFTER)},
    )
    duration = F.least(F.col("replaced") - ts_micros, F.lit(micros(max_age)))
    return with_next_ts.groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(
        F.count("*").alias("n_quotes"),
        (F.sum(duration) / micros(timedelta(seconds=1))).alias("quoted_seconds"),
        (F.sum(duration * F.col("spread")) / F.sum(duration)).alias("spread_bp"),
    )


def trades_outside_quote(
    raw_ticks: DataFrame, raw_quotes: DataFrame | None, max_age: timedelta
) -> DataFrame:
    """Return trades priced ``below`` the prevailing bid or ``above`` the ask, flagged in ``breach``.

    Ticks and quotes may be passed separately or as a union, as in :func:`match_quotes`.
    """
    price = F.col("price")
    breach = F.when(price < F.col("bid"), "below").when(price > F.col("ask"), "above")
    trades = match_quotes(raw_ticks, raw_quotes, max_age).withColumn("breach", breach)
    return trades.filter(F.isnotnull("breach")).drop("quote_ts")


def trailing_vwap(raw_ticks: DataFrame, window_duration: timedelta) -> DataFrame:
    """Return each positive-volume trade with the VWAP over the trailing ``window_duration``."""
    trades = raw_ticks.filter(F.col("volume") > 0)
    sum_exprs = {
        "n_ticks": F.lit(1),
        "span_volume": F.col("volume"),
        "turnover": trade_value(),
    }

    def clean_trades(ticks: DataFrame, *extra_columns: str) -> DataFrame:
        return clean_ticks(ticks, "volume", *extra_columns)

    window_sums = trailing_sums(
        trades, ["symbol"], "ts", window_duration, sum_exprs, clean=clean_trades
    )
    vwap = (F.col("turnover") / F.col("span_volume")).alias("vwap")
    return window_sums.select(
        "seq", "symbol", "ts", "price", "n_ticks", "span_volume", vwap
    )
