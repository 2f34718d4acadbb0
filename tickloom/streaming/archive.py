"""Ingest the raw tick stream into a validated, deduplicated archive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.market.ticks import clean_ticks, rejection_reason
from tickloom.sources.files import append_new_rows
from tickloom.streaming.runner import for_each_batch, read_stream

ARCHIVE_SCHEMA = """
    seq bigint, symbol string, ts timestamp_ntz, price double, volume bigint, trade_date date"""


def stream_tick_archive(
    spark: SparkSession,
    ticks: str,
    archive: str,
    quarantine: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Archive deduplicated valid ticks by trade date and quarantine invalid ones with a ``reason``.

    Ticks and their duplicates can arrive arbitrarily late, so a watermark cannot be used. Instead,
    each batch is deduplicated against the matching sequence number range in the affected archive
    partitions, which keeps the query stateless.
    """

    def archive_batch(batch: DataFrame, _: int) -> None:
        cleaned = clean_ticks(batch, "volume").withColumn("trade_date", F.to_date("ts"))
        append_new_rows(cleaned, archive, "seq", partition_by="trade_date")
        classified = batch.withColumns(
            {"reason": rejection_reason(), "received_on": F.to_date("received_at")}
        )
        rejected = classified.filter(F.isnotnull("reason")).distinct()
        append_new_rows(rejected, quarantine, "seq", partition_by="received_on")

    return for_each_batch(
        read_stream(spark, ticks, "trade_ticks"), archive_batch, checkpoint, every
    )
