"""Spark session setup, library settings and shared storage for intermediate data."""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
WAREHOUSE_DIR = "spark.sql.warehouse.dir"
MAX_CONCURRENT_JOBS = 6
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer setting read from the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with fewer rows than this are not worth splitting across tasks.
MIN_SLICE_ROWS = IntSetting("spark.tickloom.minSliceRows", 50_000)
# Steps that buffer rows in memory use enough tasks to average at most this many rows per task.
MAX_TASK_ROWS = IntSetting("spark.tickloom.maxTaskRows", 500_000)
# Lookup tables above this size use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = IntSetting("spark.tickloom.maxBroadcastBytes", 32 * 1024 * 1024)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the launcher's setting."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory, then to a subdirectory of the warehouse,
    which must not be a local path on a cluster. Also sets the SparkContext's checkpoint directory
    if it is unset.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = (
            f"{spark.conf.get(WAREHOUSE_DIR).rstrip('/')}/tickloom-intermediate"
        )
        if shared_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory.

    All downstream reads see the same rows, even if an executor is lost.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast, based on its JSON-serialized size."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES.get(df.sparkSession)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow instead of a list to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool so that short stages share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
