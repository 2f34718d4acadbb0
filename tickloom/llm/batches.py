"""Helpers to run vectorised Python on size-limited Arrow batches and materialise the results."""

import uuid
from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.columns import ColumnOrName
from tickloom.session import IntSetting, fits_broadcast, materialize

Tool = TypeVar("Tool")
Columns = Sequence[np.ndarray | pa.Array]

# Spark's default 64 MB batch would need gigabytes of working memory once split into words.
BATCH_BYTES = IntSetting("spark.tickloom.textBatchBytes", 2 * 1024 * 1024)
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES.get(spark))


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_arrays(
        list(columns), schema=arrow_schema
    )


def add_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    inputs: Sequence[ColumnOrName],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to batches of ``inputs``.

    Existing columns with the same names are replaced. Only ``inputs`` leave the JVM, and
    partitioning is preserved.
    """
    _set_arrow_batch_limit(df.sparkSession)
    build_batch = _make_batch_builder(schema)
    fields = StructType.fromDDL(schema)
    temp_col = temp_column_name()
    udf = F.arrow_udf(
        lambda *batch: build_batch(func(*batch)).to_struct_array(), fields
    )
    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its output.
    computed = df.withColumn(temp_col, udf.asNondeterministic()(*inputs))
    return computed.withColumns(
        {name: F.col(temp_col)[name] for name in fields.names}
    ).drop(temp_col)


def map_batches(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Apply ``func`` to each batch's columns, producing any number of rows matching ``schema``."""
    _set_arrow_batch_limit(df.sparkSession)
    build_batch = _make_batch_builder(schema)
    return df.mapInArrow(
        lambda batches: (build_batch(func(*b.columns)) for b in batches), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but apply ``func`` to the non-key columns of each whole group.

    The caller is responsible for limiting group size.
    """
    build_batch = _make_batch_builder(schema)

    def apply(group: pa.Table) -> pa.Table:
        columns = [
            column.combine_chunks() for column in group.drop_columns(list(keys)).columns
        ]
        return pa.Table.from_batches([build_batch(func(*columns))])

    return df.groupBy(*keys).applyInArrow(apply, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a getter that lazily builds and caches ``factory(*args)`` once per Python worker.

    ``args`` are broadcast, so they must be plain, serialisable values.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["arguments"])
        return cache["tool"]

    return get_resource


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and eagerly clean up its shuffle files, which are not read again.

    Otherwise they remain until the next garbage collection and accumulate on disk across steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        # Spark reads this setting when a DataFrame is created.
        df_with_cleanup = df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialise one side of a join and add a broadcast hint if it is small enough."""
    df = materialize_and_free_shuffles(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that may filter rows or modify ``text``, preserving all other columns.

    The transform receives ``doc_id``, ``text`` and a temporary struct holding the original row, so
    any columns it adds cannot collide with the caller's.
    """
    row_col = temp_column_name()
    result = transform(docs.select("doc_id", "text", F.struct("*").alias(row_col)))
    return result.select(
        F.col(row_col).withField("text", F.col("text")).alias(row_col)
    ).select(f"{row_col}.*")
