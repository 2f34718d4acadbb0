"""Index membership history, recording when each stock entered and left each index."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_positive
from tickloom.session import create_small_df
from tickloom.sources.catalog import read_raw
from tickloom.sources.versioned import VersionedTable

MEMBERSHIP_SCHEMA = """
    index_code string, symbol string, valid_from date, valid_to date, n_lists bigint,
    last_weight double"""
SNAPSHOT_SCHEMA = "index_code string, number int, effective_on date, valid_to date"
MEMBER_KEY = ("index_code", "symbol")


def update_memberships(
    spark: SparkSession, weights: str, table: str, through: date = date.max
) -> DataFrame:
    """Apply new constituent snapshots up to ``through`` to the membership history and return it.

    A membership spans consecutive snapshots of an index that contain a symbol; ``valid_to`` is the
    date of the first snapshot without it. Partitioning by that date avoids rewriting old
    memberships. Rows and applied dates are committed atomically, so no snapshot is counted twice.
    A new snapshot older than one already applied to the same index raises ``ValueError``.
    """
    history = VersionedTable(spark, table, MEMBERSHIP_SCHEMA, partition_by="valid_to")
    applied_by_index = dict(history.progress.get("lists", {}))
    weights_df = read_raw(spark, weights, "index_weights").filter(
        F.col("effective_on") <= through
    )
    snapshots = []
    for index, dates in (
        weights_df.groupBy("index_code").agg(F.collect_set("effective_on")).collect()
    ):
        applied = [date.fromisoformat(day) for day in applied_by_index.get(index, [])]
        if pending := sorted(set(dates) - set(applied)):
            if applied and pending[0] < applied[-1]:
                raise ValueError(
                    f"the {pending[0]} list of {index} came after that of {applied[-1]}"
                )
            # Snapshot 0 is a placeholder for the currently open memberships.
            snapshots += [
                (index, n, *period)
                for n, period in enumerate(pairwise([None, *pending, None]))
            ]
            applied_by_index[index] = [day.isoformat() for day in applied + pending]
    if snapshots:
        changes = _get_changed_memberships(
            history.read(),
            weights_df,
            create_small_df(spark, snapshots, SNAPSHOT_SCHEMA),
        )
        history.upsert(
            changes, _get_latest_memberships, progress={"lists": applied_by_index}
        )
    return history.read()


def _get_changed_memberships(
    history: DataFrame, weights: DataFrame, snapshots: DataFrame
) -> DataFrame:
    open_memberships = history.filter(F.isnull("valid_to")).drop("valid_to")
    existing = open_memberships.join(
        F.broadcast(snapshots.filter("number = 0")), "index_code"
    )
    incoming = weights.join(
        F.broadcast(snapshots), ["index_code", "effective_on"]
    ).select(
        *MEMBER_KEY,
        "number",
        "valid_to",
        F.col("effective_on").alias("valid_from"),
        F.lit(1).alias("n_lists"),
        F.when(is_positive("weight"), F.col("weight")).alias("last_weight"),
    )
    intervals = incoming.distinct().unionByName(existing.drop("effective_on"))
    run_id = F.col("number") - F.row_number().over(
        Window.partitionBy(*MEMBER_KEY).orderBy("number")
    )
    consecutive_runs = intervals.withColumn("run", run_id).groupBy(*MEMBER_KEY, "run")
    return consecutive_runs.agg(
        F.min("valid_from").alias("valid_from"),
        F.sum("n_lists").alias("n_lists"),
        *[F.max_by(name, "number").alias(name) for name in ("valid_to", "last_weight")],
    ).drop("run")


def _get_latest_memberships(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*MEMBER_KEY, "valid_from").agg(
        F.max("valid_to").alias("valid_to"),
        F.max("n_lists").alias("n_lists"),
        F.max_by("last_weight", "n_lists").alias("last_weight"),
    )
