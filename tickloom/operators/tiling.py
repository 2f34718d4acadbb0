"""Block partitioning of per-group cross joins into bounded-size tiles, for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import LookupTable


def with_tiles(
    df: DataFrame, by: str, is_left: Column, key: str, row_weight: Column
) -> DataFrame:
    """Replicate each row into every ``tile`` it belongs to within its group.

    Each side of a group is hashed by ``key`` into blocks; ``row_weight`` is the fraction of a block
    that a row occupies. A tile pairs one left block with one right block, so every left/right row
    pair appears in exactly one tile. Groups missing either side are dropped. Scans ``df`` twice.
    """
    block_counts_df = df.groupBy(by).agg(
        F.ceil(F.sum(F.when(is_left, row_weight))).alias("_left_blocks"),
        F.ceil(F.sum(F.when(~is_left, row_weight))).alias("_right_blocks"),
    )
    n_left = F.col("_left_blocks")
    n_right = F.col("_right_blocks")
    other_block = F.col("_other")
    joined_df = (
        LookupTable(block_counts_df.dropna(), [by])
        .attach(df)
        .filter(n_left.isNotNull())
    )
    block = F.pmod(F.xxhash64(key), F.when(is_left, n_left).otherwise(n_right))
    other_blocks = F.sequence(F.lit(0), F.when(is_left, n_right).otherwise(n_left) - 1)
    tile = F.when(is_left, block * n_right + other_block).otherwise(
        other_block * n_right + block
    )
    return joined_df.withColumn("_other", F.explode(other_blocks)).select(
        *df.columns, tile.alias("tile")
    )
