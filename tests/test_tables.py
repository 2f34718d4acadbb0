"""Test table cleaning, summary statistics and profiling."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.building import INF, NAN, frame
from tests.comparing import assert_rows, run_sql
from tickloom.operators.cleaning import clip_outliers, impute, keep_latest, standardize
from tickloom.operators.profiling import profile
from tickloom.operators.summaries import correlations, histogram, summarize
from tickloom.plans import trading
from tickloom.plans.common_sql import TICKS


def is_near_quantile(value, values, p) -> bool:
    """Return whether ``value`` occurs within ``0.001 * len(values) + 1`` ranks of quantile ``p``."""
    values = sorted(values)
    min_rank = bisect.bisect_left(values, value) + 1
    max_rank = bisect.bisect_right(values, value)
    tolerance = 0.001 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= p * len(values) <= max_rank + tolerance
    )


def values_by_symbol(pairs) -> dict:
    grouped = defaultdict(list)
    for symbol, value in pairs:
        grouped[symbol] += [] if value is None else [value]
    return grouped


def test_keep_latest_returns_whole_rows_and_treats_null_as_oldest():
    df = frame(
        "key string, version int, note string",
        [("a", 1, "old"), ("a", 2, None), ("a", None, "undated"), (None, None, "only")],
    )
    result = keep_latest(df, ["key"], ["version"], count_as="n")
    assert_rows(result, [("a", 2, None, 3), (None, None, "only", 1)])


def test_impute_returns_null_for_group_without_valid_values():
    df = frame(
        "key string, x double", [("a", 1.0), ("a", 4.0), ("a", NAN), (None, INF)]
    )
    expected = [
        ("a", 1.0, False),
        ("a", 4.0, False),
        ("a", 2.5, True),
        (None, None, False),
    ]
    assert_rows(impute(df, ["x"], "median", by=["key"]), expected)


def test_cleaning_without_group_keys_uses_global_statistics():
    df = frame("id int, x double", [(1, 0.0), (2, 10.0), (3, 20.0), (4, None)])
    imputed = impute(df, ["x"], "mean").select("id", "x")
    assert_rows(imputed, [(1, 0.0), (2, 10.0), (3, 20.0), (4, 10.0)])
    clipped = clip_outliers(df, "x", 0.25, 0.75).select("id", "clipped")
    assert_rows(clipped, [(1, 5.0), (2, 10.0), (3, 15.0), (4, None)])
    z_scores = standardize(df, "x", "z").select("id", "z")
    assert_rows(z_scores, [(1, -1.0), (2, 0.0), (3, 1.0), (4, None)])


def test_standardize_returns_zero_for_constant_values_across_partitions(spark):
    df = spark.range(999, numPartitions=7).select(
        F.lit("a").alias("key"), F.lit(0.1).alias("x")
    )
    assert standardize(df, "x", "z", ["key"]).select("z").distinct().collect() == [
        (0.0,)
    ]


def test_rollup_distinguishes_subtotals_from_null_keys():
    df = frame("key string, x int", [("a", 1), (None, 2)])
    result = summarize(df, ["key"], {"x": F.sum("x")}, totals="rollup")
    assert_rows(result, [(0, "a", 1), (0, None, 2), (1, None, 3)])


def test_histogram_assigns_boundary_values_to_correct_bins():
    edges = [i * 0.1 for i in range(11)]
    values = [
        *edges,
        *[math.nextafter(edge, -1) for edge in edges],
        INF,
        -INF,
        NAN,
        None,
    ]
    result = histogram(frame("x double", [(value,) for value in values]), "x", 0, 1, 10)
    assert_rows(
        result,
        [(*entry, 2) for entry in zip(range(12), [None, *edges], [*edges, None])],
    )


def test_correlation_is_scale_invariant_and_null_for_constant_column():
    df = frame(
        "a double, b double, c double",
        [(1.0, 3e120, 0.1), (2.0, 2e120, 0.1), (3.0, 1e120, 0.1), (NAN, 9.0, 0.1)],
    )
    expected = [("a", "b", 3, -1.0), ("a", "c", 3, None), ("b", "c", 4, None)]
    assert_rows(correlations(df, ["c", "b", "a"]), expected)


@pytest.mark.parametrize("exact", [True, False])
def test_profile_distinguishes_large_integers_but_not_signed_zeros(exact):
    df = frame("id bigint, x double", [(2**60, 0.0), (2**60 + 1, -0.0), (None, NAN)])
    counts = profile(df, ["id", "x"], exact).select(
        "column_name", "n_missing", "n_distinct"
    )
    assert_rows(counts, [("id", 1, 2), ("x", 1, 1)])


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_profile_is_within_tolerance(spark, data_dir):
    names, rows = run_sql(
        "SELECT seq, symbol, ts, price, volume, side FROM trade_ticks", data_dir
    )
    profile_df = trading.approx_profile_ticks(spark, data_dir)
    stats_by_column = {row.column_name: row for row in profile_df.collect()}
    assert sorted(stats_by_column) == sorted(names)
    for name, raw_values in zip(names, zip(*rows)):
        values = [
            x
            for x in raw_values
            if (math.isfinite(x) if isinstance(x, float) else x is not None)
        ]
        row = stats_by_column[name]
        assert (row.n_rows, row.n_missing) == (len(rows), len(rows) - len(values))
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)
        if name in ("price", "volume"):
            assert (row.min_value, row.max_value) == (min(values), max(values))
            for quartile, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
                assert is_near_quantile(quartile, values, p)
        else:
            assert row[-5:] == (None,) * 5


def test_approx_clip_bounds_are_constant_per_symbol_and_within_tolerance(
    spark, data_dir
):
    _, trades = run_sql(
        f"WITH {TICKS} SELECT seq, symbol, price * volume FROM ticks", data_dir
    )
    result = trading.approx_clip_trade_values(spark, data_dir)
    assert_rows(result.select("seq", "symbol", "trade_value"), trades)
    rows = result.collect()
    values = values_by_symbol(trade[1:] for trade in trades)
    bounds = {(row.symbol, row.lower_bound, row.upper_bound) for row in rows}
    assert len(bounds) == len(values)
    for symbol, lower, upper in bounds:
        assert (
            is_near_quantile(lower, values[symbol], 0.01)
            if values[symbol]
            else lower is None
        )
        assert (
            is_near_quantile(upper, values[symbol], 0.99)
            if values[symbol]
            else upper is None
        )
    for _, _, value, lower, upper, clipped in rows:
        assert clipped == (None if value is None else min(max(value, lower), upper))


def test_approx_median_imputes_only_missing_sizes(spark, data_dir):
    result = {
        row.quote_id: row
        for row in trading.approx_median_impute(spark, data_dir).collect()
    }
    for side in ("bid", "ask"):
        sql = f"SELECT DISTINCT quote_id, symbol, {side}_size FROM book_quotes"
        _, quotes = run_sql(sql, data_dir)
        sizes, fill_values = values_by_symbol(quote[1:] for quote in quotes), {}
        assert len(result) == len(quotes)
        for quote_id, symbol, size in quotes:
            actual = result[quote_id][f"{side}_size"]
            is_filled = result[quote_id][f"{side}_filled"]
            assert is_filled == (size is None and bool(sizes[symbol]))
            assert actual == (
                fill_values.setdefault(symbol, actual) if is_filled else size
            )
        assert fill_values
        assert all(
            is_near_quantile(value, sizes[symbol], 0.5)
            for symbol, value in fill_values.items()
        )
