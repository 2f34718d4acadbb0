"""Test operators that split large groups against brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import INF, NAN, time_after_open, configured, frame
from tests.comparing import assert_rows
from tickloom.operators.asof import asof_join
from tickloom.operators.components import connected_components
from tickloom.operators.lookup import LookupTable
from tickloom.operators.quantiles import exact_quantiles
from tickloom.operators.ranking import rank_correlation, rank_cross_section
from tickloom.operators.running import (
    WindowFrame,
    running_max,
    minimum,
    with_running_aggregates,
    running_sum,
)
from tickloom.operators.slicing import SLICE_COLUMN, NO_SPLITS, find_split_points
from tickloom.operators.trailing import trailing_row_sums, trailing_sums

FRAME_PREDICATES = {
    WindowFrame.BEFORE: lambda other, current: other < current,
    WindowFrame.UP_TO: lambda other, current: other <= current,
    WindowFrame.PEERS: lambda other, current: other == current,
    WindowFrame.FROM: lambda other, current: other >= current,
    WindowFrame.AFTER: lambda other, current: other > current,
    WindowFrame.WHOLE: lambda other, current: True,
}
SKEWED_SCHEMA = "id int, key string, step bigint, value bigint"


@pytest.fixture(scope="module")
def skewed():
    """Return rows skewed towards one hot key and one step within that key."""
    rng = random.Random(3)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", None, None, f"rare {row_id % 20}"]),
            rng.choice([7, rng.randrange(-30, 30), rng.randrange(-30, 30)]),
            rng.choice([None, rng.randrange(-50, 100)]),
        )
        for row_id in range(300)
    ]


@pytest.mark.parametrize("by", [["key"], []], ids=["grouped", "ungrouped"])
def test_running_aggregates_respect_window_frames(at_any_size, skewed, by):
    aggregates = {}
    for window_frame in WindowFrame:
        aggregates[f"total_{window_frame.name}"] = running_sum("value", window_frame)
        aggregates[f"maximum_{window_frame.name}"] = running_max("value", window_frame)
        aggregates[f"minimum_{window_frame.name}"] = minimum("value", window_frame)

    def compute_expected(row):
        group = [other[2:] for other in skewed if not by or other[1] == row[1]]
        for window_frame in WindowFrame:
            values = [
                v
                for step, v in group
                if v is not None and FRAME_PREDICATES[window_frame](step, row[2])
            ]
            yield from (
                sum(values),
                max(values, default=None),
                min(values, default=None),
            )

    result = with_running_aggregates(
        frame(SKEWED_SCHEMA, skewed), by, ["step"], aggregates
    )
    assert_rows(result, [(*row, *compute_expected(row)) for row in skewed])


def test_hot_key_is_split_into_balanced_slices(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(1_500_000).select(
        key.alias("key"), (F.col("id") ** 3).alias("step")
    )
    sliced = find_split_points(df, ["key"], ["step"]).assign(
        df, ["key"], ["step"], "left"
    )
    sizes = sliced.groupBy("key", SLICE_COLUMN).count().collect()
    assert max(size for _, _, size in sizes) < 100_000
    assert {key for key, slice_id, _ in sizes if slice_id} == {-1}


def test_small_groups_are_not_split(skewed):
    assert (
        find_split_points(frame(SKEWED_SCHEMA, skewed), ["key"], ["step"]) is NO_SPLITS
    )


def test_tied_rows_in_hot_key_are_spread_across_partitions(spark):
    df = spark.range(400_000, numPartitions=32).selectExpr(
        "id", "'hot' AS key", "1 AS step"
    )
    summed = with_running_aggregates(
        df, ["key"], ["step"], {"sum": running_sum("id", WindowFrame.UP_TO)}
    )
    # AQE would otherwise coalesce these small shuffle partitions.
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            summed.groupBy(F.spark_partition_id(), "sum").count().collect()
        )
    assert {row["sum"] for row in partition_counts} == {sum(range(400_000))}
    assert max(row["count"] for row in partition_counts) < 400_000 / 3


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(at_any_size, skewed):
    labels = {"hot": "a", None: "b", "rare 1": "c", "unused": "d"}
    table = LookupTable(
        frame("key string, label string", list(labels.items())), ["key"]
    )
    result = table.attach(frame(SKEWED_SCHEMA, skewed))
    assert_rows(result, [(*row, labels.get(row[1])) for row in skewed])


def test_lookup_keeps_rows_with_unmatched_hot_key(as_if_huge, skewed):
    table = LookupTable(frame("key string, label string", [("rare 1", "c")]), ["key"])
    result = table.attach(frame(SKEWED_SCHEMA, skewed))
    assert_rows(result, [(*row, "c" if row[1] == "rare 1" else None) for row in skewed])


def test_exact_quantiles_match_numpy(at_any_size):
    rng = random.Random(4)
    groups = {
        "ties": [float(rng.choice([0, 0, 0, 1, 5])) for _ in range(101)],
        None: [rng.gauss(0, 1) for _ in range(150)],
        "single": [2.5],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows += [(key, value) for key in ("ties", "nothing") for value in (None, NAN, INF)]
    probabilities = {"least": 0.0, "low": 0.01, "median": 0.5, "high": 0.7, "most": 1.0}
    result = exact_quantiles(
        frame("key string, x double", rows), "x", probabilities, ["key"]
    )
    expected = [
        (key, *np.quantile(xs, list(probabilities.values())))
        for key, xs in groups.items()
    ]
    assert_rows(result, expected)


def test_ranks_and_buckets_match_native_window_functions(as_if_huge, skewed):
    df = frame(SKEWED_SCHEMA, skewed)
    key_window = Window.partitionBy("key")
    rank_window = key_window.orderBy(F.desc_nulls_last("value"), "id")
    expected = df.select(
        "*",
        F.row_number().over(rank_window),
        F.count("*").over(key_window),
        F.ntile(7).over(rank_window),
    )
    assert_rows(
        rank_cross_section(df, "value", ["key"], "id", buckets=7), expected.collect()
    )


@pytest.mark.parametrize(
    "tolerance", [None, timedelta(0), timedelta(seconds=3)], ids=str
)
def test_asof_join_matches_latest_row_within_tolerance(as_if_huge, skewed, tolerance):
    timestamped = [
        (row_id, key, time_after_open(seconds=step), value)
        for row_id, key, step, value in skewed
    ]
    left = [row[:3] for row in timestamped[30:]] + [(-1, "hot", None)]
    right = timestamped[:30] * 2 + [(-2, "hot", None, 5)]

    def find_match(key, ts):
        candidates = [
            (right_ts, version, value)
            for version, right_key, right_ts, value in right
            if key and ts and right_ts and right_key == key and right_ts <= ts
            if tolerance is None or ts - right_ts <= tolerance
        ]
        return max(candidates, key=lambda row: row[:2], default=(None, None, None))

    result = asof_join(
        frame("id int, key string, ts timestamp_ntz", left),
        frame("version int, key string, ts timestamp_ntz, value bigint", right),
        by=["key"],
        on="ts",
        tiebreak=["version"],
        tolerance=tolerance,
        matched_on="since",
    )
    assert_rows(result, [(*row, *find_match(*row[1:])) for row in left])


def test_asof_self_join_does_not_match_null_keys_or_timestamps(at_any_size):
    join_keys = [("a", time_after_open()), (None, time_after_open()), ("a", None)]
    right = [(None, *join_key, 5) for join_key in join_keys]
    left = [(row_id, *join_key, None) for row_id, join_key in enumerate(join_keys)]
    df = frame("id int, key string, ts timestamp_ntz, value int", left + right)
    result = asof_join(df, ["value"], ["key"], "ts")
    assert_rows(result.select("id", "value"), [(0, 5), (1, None), (2, None)])


def test_asof_join_rejects_conflicting_column_names():
    df = frame("key string, ts timestamp_ntz, value int", [])
    with pytest.raises(ValueError, match="value"):
        asof_join(df, df, ["key"], "ts")


def test_unpivoted_rank_correlation_handles_null_keys_duplicates_and_missing_values(
    at_any_size, skewed
):
    rows = skewed + skewed[::7]
    column_indices = {"id": 0, "step": 2}

    def compute_expected(key, column):
        pairs = [(row[column_indices[column]], row[3]) for row in rows if row[1] == key]
        ranks = (
            pd.DataFrame([pair for pair in pairs if pair[0] != 7], dtype=float)
            .dropna()
            .rank()
        )
        if len(ranks):
            has_variance = ranks.nunique().min() > 1
            yield column, key, len(ranks), (
                float(ranks[0].corr(ranks[1])) if has_variance else None
            )

    df = frame("id bigint, key string, step bigint, value bigint", rows)
    unpivot = F.expr(
        "stack(2, 'id', nullif(id, 7), 'step', nullif(step, 7)) AS (side, x)"
    )
    expected = [
        row
        for key in {r[1] for r in rows}
        for column in column_indices
        for row in compute_expected(key, column)
    ]
    by = ["side", "key"]
    assert_rows(rank_correlation(df, "x", "value", by, unpivot), expected)
    assert_rows(rank_correlation(df.select("*", unpivot), "x", "value", by), expected)
    assert_rows(rank_correlation(df.limit(0), "x", "value", by, unpivot), [])


def test_trailing_sums_use_inclusive_bounds(at_any_size, skewed):
    df = frame(SKEWED_SCHEMA, skewed).withColumn(
        "ts", F.expr("timestamp_seconds(step)")
    )
    result = trailing_sums(
        df, ["key"], "ts", timedelta(seconds=20), {"sum": F.col("value")}
    )
    expected = [
        (
            row_id,
            sum(v or 0 for _, k, s, v in skewed if k == key and step - 20 <= s <= step),
        )
        for row_id, key, step, _ in skewed
    ]
    assert_rows(result.select("id", "sum"), expected)


def test_trailing_sums_keep_precision_after_large_value_leaves_window():
    values = [1e18, 0.1, 0.2, None, 0.4, 0.5, 0.6]
    df = frame(
        "key string, step int, x double", [("a", *entry) for entry in enumerate(values)]
    )
    result = trailing_row_sums(df, ["key"], "step", 3, {"sum": F.col("x")})
    assert_rows(
        result.select("step", "sum"),
        [(2, 1e18), (3, 0.3), (4, 0.6), (5, 0.9), (6, 1.5)],
    )


def test_connected_components_handle_long_chains_and_hubs():
    chain = random.Random(5).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, spoke) for spoke in range(100, 140)],
        (900, 900),
    ]
    result = connected_components(frame("a int, b int", edges), "a", "b")
    assert Counter(component for _, component in result.collect()) == {0: 23, 100: 40}
