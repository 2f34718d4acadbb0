"""Source, sink and trigger helpers shared by all streaming jobs."""

import re
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.clock import format_interval
from tickloom.sources import filesystem
from tickloom.sources.catalog import SCHEMAS


def read_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the named raw table's schema.

    All pending files are read in a single micro-batch, so no part of a backlog is treated as late.
    """
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs, so bracket the last character.
        path = re.sub(r".\Z", r"[\g<0>]", path)
    return spark.readStream.schema(SCHEMAS[table]).parquet(path)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_to_folder(
    df: DataFrame, output: str, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    """Append each row of a stream to a Parquet directory exactly once."""
    return _start_query(
        df.writeStream.format("parquet").option("path", output), checkpoint, every
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID. A restart may replay the last batch."""
    return _start_query(df.writeStream.foreachBatch(process_batch), checkpoint, every)
