"""Tables maintained by streaming upserts.

The merges use only min and max, so they tolerate duplicates, late rows and replayed batches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.market.prices import daily_closes
from tickloom.market.ticks import valid_quotes, valid_ticks
from tickloom.operators.cleaning import keep_latest
from tickloom.operators.lookup import LookupTable
from tickloom.sources.catalog import SCHEMAS, read_raw
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.runner import for_each_batch, read_stream

ALERT_SCHEMA = """
    symbol string, trade_date date, direction string, reference_close double,
    first_ts timestamp_ntz, first_seq bigint, first_price double, extreme_price double"""


def open_latest_quotes_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by :func:`stream_latest_quotes`."""
    return VersionedTable(spark, path, SCHEMAS["book_quotes"])


def open_alerts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by :func:`stream_price_alerts`."""
    return VersionedTable(spark, path, ALERT_SCHEMA, partition_by="trade_date")


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return keep_latest(quotes, ["symbol"], ["ts", "quote_id"])


def stream_latest_quotes(
    spark: SparkSession,
    quotes: str,
    table: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each symbol's latest valid quote into a table. Inactive symbols never expire."""
    quotes_table = open_latest_quotes_table(spark, table)

    def upsert(batch: DataFrame, _: int) -> None:
        quotes_table.upsert(_get_latest_quotes(valid_quotes(batch)), _get_latest_quotes)

    return for_each_batch(
        read_stream(spark, quotes, "book_quotes"), upsert, checkpoint, every
    )


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    is_up = F.col("direction") == "up"
    extreme_price = F.when(is_up, F.max("extreme_price")).otherwise(
        F.min("extreme_price")
    )
    merged = alerts.groupBy("symbol", "trade_date", "direction").agg(
        F.min(
            F.struct("first_ts", "first_seq", "first_price", "reference_close")
        ).alias("first"),
        extreme_price.alias("extreme_price"),
    )
    return merged.select(
        "symbol", "trade_date", "direction", "first.*", "extreme_price"
    )


def stream_price_alerts(
    spark: SparkSession,
    ticks: str,
    prices: str,
    table: str,
    checkpoint: str,
    upper: float = 1.1,
    lower: float = 0.9,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert one alert per symbol, day and direction when trades breach a price threshold.

    A breach is ``up`` at or above ``upper`` times the last close, and ``down`` at or below
    ``lower`` times it. Each alert records the earliest breach and the most extreme price. Closing
    prices are read once at startup.
    """
    closes = daily_closes(read_raw(spark, prices, "daily_prices"))
    last_close = F.max_by("close", "trade_date").alias("reference_close")
    close_lookup = LookupTable(closes.groupBy("symbol").agg(last_close), ["symbol"])
    alerts_table = open_alerts_table(spark, table)

    def upsert(batch: DataFrame, _: int) -> None:
        ratio = F.col("price") / F.col("reference_close")
        trades = close_lookup.attach(valid_ticks(batch)).select(
            "symbol",
            F.to_date("ts").alias("trade_date"),
            F.when(ratio >= upper, "up")
            .when(ratio <= lower, "down")
            .alias("direction"),
            "reference_close",
            *[F.col(name).alias(f"first_{name}") for name in ("ts", "seq", "price")],
            F.col("price").alias("extreme_price"),
        )
        alerts_table.upsert(
            _merge_alerts(trades.filter(F.isnotnull("direction"))), _merge_alerts
        )

    return for_each_batch(
        read_stream(spark, ticks, "trade_ticks"), upsert, checkpoint, every
    )
