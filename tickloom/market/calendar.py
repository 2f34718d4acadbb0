"""Align daily series with the trading calendar (``cal_date``, ``is_open``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.market.bars import PRICE_COLUMNS
from tickloom.market.prices import (
    DAILY_KEYS,
    adjust_closes,
    history_window,
    next_return,
)


def get_trading_days(calendar: DataFrame) -> DataFrame:
    """Return each trading day's ``trade_date`` and ``day_number``, with a broadcast hint.

    The calendar has one row per date, so its size is independent of data volume.
    """
    dates = calendar.filter("is_open").agg(
        F.sort_array(F.collect_set("cal_date")).alias("dates")
    )
    return F.broadcast(
        dates.select(F.posexplode("dates").alias("day_number", "trade_date"))
    )


def tradable_prices(
    closes: DataFrame, actions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the ``close``, ``day_number`` and adjusted ``price`` for trading days only."""
    adjusted = adjust_closes(closes, actions).join(
        get_trading_days(calendar), "trade_date"
    )
    return adjusted.select(
        *DAILY_KEYS, "close", "day_number", F.col("adj_close").alias("price")
    )


def _explode_calendar_gaps(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each row into its own ``day`` and each ``missed`` trading day before the next row."""
    trading_days = calendar.filter("is_open").select(
        F.col("cal_date").alias("day"), "is_open"
    )
    last_day = F.coalesce(F.date_sub("next_date", 1), "trade_date")
    return (
        series.withColumn("next_date", F.lead("trade_date").over(history_window()))
        .withColumn("day", F.explode(F.sequence("trade_date", last_day)))
        .join(F.broadcast(trading_days), "day", "left")
        .withColumn("missed", F.col("day") > F.col("trade_date"))
        .filter(~F.col("missed") | F.col("is_open"))
    )


def align_calendar(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a ``filled`` bar for each missing trading day between a symbol's first and last bar.

    Filled bars forward-fill all prices from the previous close and have volume 0. Null volumes in
    existing bars also become 0.
    """
    is_missing = F.col("missed")
    return _explode_calendar_gaps(daily, calendar).select(
        "symbol",
        F.col("day").alias("trade_date"),
        *[
            F.when(is_missing, F.col("close")).otherwise(F.col(name)).alias(name)
            for name in PRICE_COLUMNS
        ],
        F.coalesce(F.when(~is_missing, F.col("volume")), F.lit(0)).alias("volume"),
        is_missing.alias("filled"),
    )


def trading_halts(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of missing trading days between consecutive closes, with the return across each."""
    days = _explode_calendar_gaps(
        closes.withColumn("gap_return", next_return()), calendar
    )
    halts = (
        days.filter("missed")
        .groupBy("symbol", F.col("next_date").alias("resumed_on"), "gap_return")
        .agg(
            F.min("day").alias("first_missed"),
            F.max("day").alias("last_missed"),
            F.count("*").alias("n_days"),
        )
    )
    return halts.select(
        "symbol", "first_missed", "last_missed", "n_days", "resumed_on", "gap_return"
    )
