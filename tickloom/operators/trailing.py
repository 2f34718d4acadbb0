"""Rolling window sums whose cost per row is independent of the window size.

Spark's sliding frames re-aggregate the whole window for every row. This module splits a series into
window-sized blocks, so each window is a prefix of its own block plus a suffix of the previous one.
Both are running sums, and no subtraction is involved, so no precision is lost to cancellation.

Each row therefore contributes to two blocks. Large tables are partitioned into time buckets of many
blocks, so most rows are replicated into their second block only after the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import micros, to_micros
from tickloom.operators.lookup import MAX_HOT_KEYS, join_null_safe
from tickloom.operators.running import WindowFrame, with_running_aggregates, running_sum
from tickloom.operators.slicing import (
    NO_SPLITS,
    GroupSizes,
    estimate_group_sizes,
    find_split_points,
)
from tickloom.operators.spreading import repartition_by_group, choose_partition_count
from tickloom.operators.stretches import (
    SPANS_PER_TIME_BUCKET,
    TIME_BUCKET_COLUMN,
    explode_time_buckets,
)
from tickloom.session import MAX_TASK_ROWS, MIN_SLICE_ROWS


def _explode_time_blocks(df: DataFrame, on: str, span: timedelta) -> DataFrame:
    """Emit each row twice: in its own time block and, flagged as ``_carried``, in the next one."""
    time, block_micros = to_micros(on), micros(span)
    offset = F.pmod(time, F.lit(block_micros))
    blocks_df = df.withColumns({"_offset": offset, "_block": time - offset})
    exploded_df = blocks_df.withColumn(
        "_carried", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    shift = F.when(F.col("_carried"), block_micros).otherwise(0)
    return exploded_df.withColumn("_block", F.col("_block") + shift)


def _repartition_by_time_bucket(
    df: DataFrame, by: Sequence[str], on: str, span: timedelta, block_sizes: GroupSizes
) -> DataFrame:
    """Repartition by key and ``TIME_BUCKET_COLUMN``.

    Each bucket's ``_length`` is a whole number of blocks. Hot keys, those with large
    ``block_sizes``, get shorter buckets (down to a single block) so that each bucket fits in one
    task. At most ``MAX_HOT_KEYS`` such keys are broadcast.
    """
    spark = df.sparkSession
    block_micros = micros(span)
    blocks_per_bucket = F.greatest(
        F.floor(MIN_SLICE_ROWS.get(spark) / F.max("_rows")), F.lit(1)
    )
    keys_df = block_sizes.groups.groupBy(*by).agg(blocks_per_bucket.alias("_blocks"))
    hot_keys_df = keys_df.filter(F.col("_blocks") < SPANS_PER_TIME_BUCKET).orderBy(
        "_blocks", *by
    )
    bucket_micros = F.coalesce("_blocks", F.lit(SPANS_PER_TIME_BUCKET)) * block_micros
    bucketed_df = join_null_safe(df, F.broadcast(hot_keys_df.limit(MAX_HOT_KEYS)), by)
    bucketed_df = explode_time_buckets(
        bucketed_df.withColumn("_length", bucket_micros),
        on,
        F.col("_length"),
        F.lit(block_micros),
    )
    # Each task deduplicates as well as sorts, and buckets are distributed less evenly than blocks.
    # With a third of the rows, a task still needs less memory than one that only sorts blocks.
    return bucketed_df.repartition(
        3 * choose_partition_count(spark, block_sizes.n_rows), *by, TIME_BUCKET_COLUMN
    )


def trailing_sums(
    df: DataFrame,
    by: Sequence[str],
    on: str,
    span: timedelta,
    sums: Mapping[str, Column],
    proxy_df: DataFrame | None = None,
    clean: Callable[..., DataFrame] = lambda input_df, *passthrough_cols: input_df,
) -> DataFrame:
    """Add rolling ``sums`` per key over the inclusive window ``[t - span, t]`` for each row time.

    ``proxy_df`` is a table with roughly the same keys and timestamps that is cheaper to scan than
    ``df``. If given, it is used instead of ``df`` to detect skew.

    ``clean(input_df, *passthrough_cols)`` first drops invalid and duplicate rows, and must preserve
    ``passthrough_cols``. Unlike cleaning ``df`` beforehand, this needs no extra shuffle.
    """
    if span <= timedelta(0):
        raise ValueError("span must be positive")
    is_carried = F.col("_carried")
    block = F.col("_block")
    block_keys = [*by, "_block"]
    aggregates = {}
    for name, value in sums.items():
        aggregates[f"_start_{name}"] = running_sum(
            F.when(~is_carried, value), WindowFrame.UP_TO
        )
        aggregates[f"_end_{name}"] = running_sum(
            F.when(is_carried, value), WindowFrame.FROM
        )
    blocks_df = _explode_time_blocks(df if proxy_df is None else proxy_df, on, span)
    block_sizes = estimate_group_sizes(blocks_df, block_keys, keep=True)
    splits = find_split_points(blocks_df, block_keys, ["_offset"], block_sizes)

    def aggregate_by_block(input_df: DataFrame) -> DataFrame:
        return with_running_aggregates(
            _explode_time_blocks(clean(input_df), on, span),
            block_keys,
            ["_offset"],
            aggregates,
            splits,
        )

    def aggregate_by_time_bucket(input_df: DataFrame) -> DataFrame:
        bucketed_df = clean(
            _repartition_by_time_bucket(input_df, by, on, span, block_sizes),
            TIME_BUCKET_COLUMN,
            "_length",
        )
        is_in_bucket = (block - F.pmod(block, "_length")).eqNullSafe(
            F.col(TIME_BUCKET_COLUMN)
        )
        in_bucket_df = _explode_time_blocks(bucketed_df, on, span).filter(is_in_bucket)
        return with_running_aggregates(
            in_bucket_df,
            [*block_keys, TIME_BUCKET_COLUMN],
            ["_offset"],
            aggregates,
            NO_SPLITS,
        )

    # If one task could deduplicate the input, doing so alongside the sorts is not worth the memory.
    is_small = block_sizes.n_rows / 2 <= MAX_TASK_ROWS.get(df.sparkSession)
    if is_small or not by:
        parts = [aggregate_by_block(df)]
    elif splits is NO_SPLITS:
        parts = [aggregate_by_time_bucket(df)]
    else:
        # Skew may come from duplicates of one row, so clean skewed keys before co-locating their rows.
        skewed_keys_df = F.broadcast(splits.points.select(*by))
        parts = [
            aggregate_by_time_bucket(
                join_null_safe(df, skewed_keys_df, by, "left_anti")
            ),
            aggregate_by_block(join_null_safe(df, skewed_keys_df, by, "left_semi")),
        ]
    window_sums = [
        (F.col(f"_start_{name}") + F.col(f"_end_{name}")).alias(name) for name in sums
    ]
    result_dfs = [
        part.filter(~is_carried).select(*clean(df).columns, *window_sums)
        for part in parts
    ]
    return reduce(DataFrame.union, result_dfs)


def trailing_row_sums(
    df: DataFrame,
    by: Sequence[str],
    on: str,
    n: int,
    sums: Mapping[str, Column],
    centred: Sequence[str] = (),
) -> DataFrame:
    """Add rolling ``sums`` over the last ``n`` rows per key, dropping rows without a full window.

    Within ``sums``, the ``centred`` columns are relative to their values in one row of the window.
    This keeps variances numerically stable, and exactly zero for constant values.

    Each key is sorted in a single task, so use this for series of bounded length, such as daily
    data. Rows are counted first to size the partitions, so ``df`` should be cheap to read twice.
    """
    series_window = Window.partitionBy(*by).orderBy(on)
    index = F.col("_index")
    prefix_window, suffix_window = (
        frame.window([*by, "_block"], ["_index"])
        for frame in (WindowFrame.UP_TO, WindowFrame.FROM)
    )
    # Same ordering as ``series_window``, expressed so that it reuses the sort of ``prefix_window``.
    lag_window = Window.partitionBy(*by).orderBy("_block", "_index")
    series_df = repartition_by_group(df, by, df.count()).withColumns(
        {"_index": F.row_number().over(series_window) - 1, "_raw": F.struct(*centred)}
    )
    series_df = series_df.withColumns(
        {"_block": index - index % n, "_next": F.lead("_raw").over(series_window)}
    )
    # Both parts of a window are centred on the first row of its last block.
    for part, window, origin_col in (
        ("_end", suffix_window, "_next"),
        ("_start", prefix_window, "_raw"),
    ):
        series_df = series_df.withColumn("_origin", F.first(origin_col).over(window))
        centred_df = series_df.withColumns(
            {c: F.col("_raw")[c] - F.col("_origin")[c] for c in centred}
        )
        addends = {
            f"{part}_{name}": F.coalesce(value, F.lit(0))
            for name, value in sums.items()
        }
        series_df = centred_df.withColumns(
            {name: F.sum(x).over(window) for name, x in addends.items()}
        )

    def combine_partial_sums(name: str) -> Column:
        suffix_sum = F.lag(f"_end_{name}", n - 1).over(lag_window)
        previous_block_sum = F.when(index % n < n - 1, suffix_sum).otherwise(0)
        return (F.col(f"_start_{name}") + previous_block_sum).alias(name)

    restored_df = series_df.withColumns({name: F.col("_raw")[name] for name in centred})
    result_df = restored_df.select(*df.columns, index, *map(combine_partial_sums, sums))
    return result_df.filter(index >= n - 1).drop("_index")
