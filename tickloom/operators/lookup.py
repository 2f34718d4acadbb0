"""Many-to-one lookup joins for large tables with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import MIN_SLICE_ROWS, fits_broadcast, materialize

MAX_HOT_KEYS = 10_000
SAMPLES_PER_HOT_KEY = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class LookupTable:
    """A table with one row per key, materialised once and reused across joins.

    The join strategy depends on its measured size. A small table is broadcast. For a large table,
    only the hot keys are broadcast, and the remaining low-frequency keys use a shuffle join.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self._on = list(on)
        self._values = [name for name in table.columns if name not in on]
        self._table = materialize(table)
        self._is_small = fits_broadcast(self._table)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup's value columns to ``df``; they are null for unmatched keys."""
        if not self._on:
            scalar_cols = {
                name: self._table.select(name).scalar() for name in self._values
            }
            return df.withColumns(scalar_cols)
        if self._is_small:
            return join_null_safe(df, F.broadcast(self._table), self._on)
        return self._attach_by_shuffle(df)

    def _attach_by_shuffle(self, df: DataFrame) -> DataFrame:
        lookup_df = self._table.select(
            *self._on, F.struct(*self._values).alias("_entry")
        )
        hot_lookup_df = join_null_safe(self._hot_keys(df), lookup_df, self._on).select(
            *self._on, F.col("_entry").alias("_hot_entry"), F.lit(True).alias("_is_hot")
        )
        # Hot keys are resolved by the broadcast join. Their salt matches no lookup entry and keeps
        # their rows as evenly distributed in the shuffle as they were in the input partitions.
        salted_df = join_null_safe(
            df, F.broadcast(materialize(hot_lookup_df)), self._on
        ).withColumn(
            "_salt", F.when(F.col("_is_hot"), F.spark_partition_id()).otherwise(-1)
        )
        joined_df = join_null_safe(
            salted_df,
            lookup_df.withColumn("_salt", F.lit(-1)).hint("merge"),
            [*self._on, "_salt"],
        )
        entry = F.coalesce("_hot_entry", "_entry")
        return joined_df.select(
            *df.columns, *[entry[name].alias(name) for name in self._values]
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / MIN_SLICE_ROWS.get(df.sparkSession))
        sample_df = df.select(self._on).sample(fraction, seed=0)
        counts_df = sample_df.groupBy(self._on).agg(F.count("*").alias("_seen"))
        hot_keys_df = counts_df.filter(F.col("_seen") >= SAMPLES_PER_HOT_KEY)
        return hot_keys_df.orderBy(F.desc("_seen")).limit(MAX_HOT_KEYS).select(self._on)
