"""Validate daily bars against listings, the trading calendar and corporate actions."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_positive
from tickloom.market.bars import PRICE_COLUMNS
from tickloom.market.calendar import get_trading_days
from tickloom.market.prices import DAILY_KEYS, RAW_COLUMN_NAMES
from tickloom.operators.cleaning import keep_latest

QUALITY_FLAGS = ("bad_listing", "bad_date", "bad_prices", "unexplained_jump")


def validate_prices(
    daily_prices: DataFrame,
    instruments: DataFrame,
    calendar: DataFrame,
    actions: DataFrame,
    ratio_bounds: tuple[float, float] = (0.89, 1.11),
) -> DataFrame:
    """Return the latest record per symbol and day, with ``QUALITY_FLAGS`` and a ``published`` flag.

    A bar is valid if its symbol was listed, its date is a trading day and its prices are
    consistent. It is flagged as an unexplained jump if the ratio of its close to the previous
    trading day's valid close is outside ``ratio_bounds`` and no completed corporate action took
    effect in between.
    """
    trade_date = F.col("trade_date")
    listings = instruments.select(
        "symbol", "listed_on", "delisted_on", F.lit(True).alias("known")
    )
    completed_actions = actions.filter(F.col("stage") == "done").groupBy("symbol")
    enriched_prices = (
        keep_latest(daily_prices, DAILY_KEYS, ["record_id"])
        .join(get_trading_days(calendar), "trade_date", "left")
        .join(listings, "symbol", "left")
        .join(
            completed_actions.agg(F.collect_set("ex_date").alias("ex_dates")),
            "symbol",
            "left",
        )
    )
    is_unlisted = (
        F.isnull("known")
        | (trade_date < F.col("listed_on"))
        | (trade_date >= F.col("delisted_on"))
    )
    error_flags = {
        "bad_listing": is_unlisted.eqNullSafe(True),
        "bad_date": F.isnull("day_number"),
        "bad_prices": ~_has_consistent_prices(),
    }
    is_valid = ~F.greatest(*error_flags)
    previous_day_window = (
        Window.partitionBy("symbol").orderBy("day_number").rangeBetween(-1, -1)
    )
    previous_bar = F.max(F.when(is_valid, F.struct(trade_date, "close_px"))).over(
        previous_day_window
    )
    has_action = F.exists(
        "ex_dates",
        lambda ex_date: (ex_date > F.col("before.trade_date"))
        & (ex_date <= trade_date),
    )
    is_jump = is_valid & ~(F.col("close_px") / F.col("before.close_px")).between(
        *ratio_bounds
    )
    return (
        enriched_prices.withColumns(error_flags)
        .withColumn("before", previous_bar)
        .withColumn(
            "unexplained_jump", is_jump.eqNullSafe(True) & ~has_action.eqNullSafe(True)
        )
        .select(
            *daily_prices.columns,
            *QUALITY_FLAGS,
            (~F.greatest(*QUALITY_FLAGS)).alias("published")
        )
    )


def _has_consistent_prices() -> Column:
    low, high = F.col("low_px"), F.col("high_px")
    range_checks = [F.col(name).between(low, high) for name in ("open_px", "close_px")]
    return reduce(
        operator.and_,
        [is_positive(RAW_COLUMN_NAMES[name]) for name in PRICE_COLUMNS] + range_checks,
    )
