"""Read and write tables stored as Parquet, CSV or JSON directories."""

import logging
import secrets
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.session import MAX_BROADCAST_BYTES, materialize
from tickloom.sources import filesystem

logger = logging.getLogger(__name__)

# RFC 4180 quoting without trimming or normalisation, so that any string survives a round trip.
# Null is written as an empty field and an empty string as a pair of quotes.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's default formats truncate timestamps to milliseconds.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": CSV_DIALECT | TIMESTAMP_FORMAT_OPTIONS,
    "json": TIMESTAMP_FORMAT_OPTIONS,
}
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        "unescapedQuoteHandling": "RAISE_ERROR",
        # Empty fields are always null; a unique sentinel preserves "" as an empty string.
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"mode": "FAILFAST"},
}
FORMATS = tuple(READ_OPTIONS)
# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a file or directory. CSV and JSON require a schema.

    A malformed record fails the read, though Spark only parses and validates the values that a
    query uses. CSV fields may contain line breaks; if none do, pass ``multiLine="false"`` so that
    large files can be split across tasks.
    """
    _check_format(file_format)
    reader = spark.read.format(file_format).options(
        **(READ_OPTIONS[file_format] | options)
    )
    if schema is not None:
        return reader.schema(schema).load(path)
    if file_format != "parquet":
        raise ValueError(f"reading {file_format} needs a schema")
    return reader.load(path)


def _create_writer(
    df: DataFrame, file_format: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    _check_format(file_format)
    if partition_by:
        # Rebalance to avoid small files and split skewed partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(file_format).options(**WRITE_OPTIONS[file_format])
    return writer.partitionBy(*partition_by)


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
) -> None:
    """Write a table to a directory. Fail if the output exists, unless ``overwrite`` is set.

    Overwriting never deletes data. The old output stays in place until the new write completes,
    and is then renamed to ``<path>.replaced-<id>``.
    """
    spark = df.sparkSession
    writer = _create_writer(df, file_format, partition_by)
    if not (overwrite and filesystem.exists(spark, path)):
        writer.save(path)
        return
    path, run_id = path.rstrip("/"), uuid.uuid4().hex
    writer.save(f"{path}.new-{run_id}")
    filesystem.move(spark, path, f"{path}.replaced-{run_id}")
    filesystem.move(spark, f"{path}.new-{run_id}", path)
    logger.info("the previous output is kept as %s.replaced-%s", path, run_id)


def write_and_read_back(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
) -> DataFrame:
    """Write a table with :func:`write_table` and return the rows read back from ``path``."""
    write_table(df, path, file_format, partition_by, overwrite)
    return read_table(df.sparkSession, path, file_format, df.schema).select(df.columns)


def filter_affected_partitions(
    existing: DataFrame, incoming: DataFrame, partition_by: str
) -> DataFrame:
    """Filter ``existing`` to the partitions present in ``incoming``, pruning all others."""
    values = [row[0] for row in incoming.select(partition_by).distinct().collect()]
    partition = F.col(partition_by)
    return existing.filter(
        partition.isin(values) | (partition.isNull() & F.lit(None in values))
    )


def filter_new_rows(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: str | None = None
) -> DataFrame:
    """Return the rows whose ``keys`` are not already in the Parquet table at ``path``.

    Partition values must be dates or integers. Only the affected partitions are listed, and only
    row groups that overlap the incoming range of the first key column are read.
    """
    spark = df.sparkSession
    if not filesystem.exists(spark, path):
        return df
    df, first_key = materialize(df), F.col(keys[0])
    partition = F.coalesce(
        F.col(partition_by or keys[0]).cast("string"), F.lit(NULL_PARTITION)
    )
    dir_col = (
        F.concat(F.lit(f"{path}/{partition_by}="), partition)
        if partition_by
        else F.lit(path)
    )
    affected_dirs, min_key, max_key, key_bytes = df.agg(
        F.collect_set(dir_col),
        F.min(first_key).cast("string"),
        F.max(first_key).cast("string"),
        F.sum(F.octet_length(F.concat_ws(",", *keys)) + 8),
    ).first()
    existing_dirs = [
        dir_path for dir_path in affected_dirs if filesystem.exists(spark, dir_path)
    ]
    if not existing_dirs:
        return df
    incoming_keys = df.select(*keys)
    key_type = df.schema[keys[0]].dataType
    in_range = first_key.between(
        F.lit(min_key).cast(key_type), F.lit(max_key).cast(key_type)
    )
    existing_keys = (
        spark.read.schema(incoming_keys.schema).parquet(*existing_dirs).filter(in_range)
    )
    if key_bytes <= MAX_BROADCAST_BYTES.get(spark):
        # Broadcast a small batch so that the existing keys are scanned rather than shuffled.
        existing_keys = existing_keys.join(
            F.broadcast(incoming_keys), list(keys), "left_semi"
        )
    return df.join(existing_keys, list(keys), "left_anti").select(df.columns)


def append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to a Parquet table."""
    writer = _create_writer(df, "parquet", [partition_by] if partition_by else [])
    # With a shared attempt ID, Hadoop would also commit task output left by a killed earlier write.
    writer = writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )
    writer.mode("append").save(path)


def append_new_rows(
    df: DataFrame, path: str, key: str, partition_by: str | None = None
) -> None:
    """Idempotently append the rows whose ``key`` is not already in the Parquet table.

    ``key`` must be non-null and unique in ``df``, and each value must always map to the same
    partition.
    """
    append(filter_new_rows(df, path, [key], partition_by), path, partition_by)
