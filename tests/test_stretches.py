"""Test that partitioning by time range preserves results across partition boundaries."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import (
    NAN,
    time_after_open,
    configured,
    frame,
    make_quote,
    make_tick,
)
from tests.comparing import assert_rows
from tickloom.market.execution import match_quotes, trailing_vwap
from tickloom.operators.trailing import trailing_sums
from tickloom.plans import trading
from tickloom.session import MAX_TASK_ROWS, MIN_SLICE_ROWS
from tickloom.sources.catalog import SCHEMAS

SPAN = timedelta(seconds=5)


@pytest.mark.parametrize("seconds", [0, 3])
def test_match_quotes_gives_same_result_for_combined_and_separate_feeds(
    at_any_size, seconds
):
    rng = random.Random(7)
    events = [
        (time_after_open(seconds=rng.randrange(400)), rng.choice("AAB"))
        for _ in range(900)
    ]
    trades = [
        make_tick(n, ts, 10.0, symbol=symbol)
        for n, (ts, symbol) in enumerate(events[:600])
    ]
    quote_rows = [
        make_quote(n, ts, 9.0, 11.0, symbol)
        for n, (ts, symbol) in enumerate(events[600:])
    ]
    invalid_ticks = [
        make_tick(-1, None, 10.0),
        make_tick(-2, time_after_open(), -1.0),
        make_tick(-3, time_after_open(), 10.0, symbol=None),
    ]
    ticks = frame(SCHEMAS["trade_ticks"], trades + trades[:50] + invalid_ticks)
    quotes = frame(SCHEMAS["book_quotes"], quote_rows + quote_rows[:50])
    combined_df = ticks.unionByName(quotes, allowMissingColumns=True)
    max_age = timedelta(seconds=seconds)
    expected_df = match_quotes(ticks, quotes, max_age, "volume")
    assert_rows(
        match_quotes(combined_df, None, max_age, "volume"), expected_df.collect()
    )


def test_large_tick_input_is_cleaned_and_summed_with_one_shuffle(
    spark, small_dir, capsys
):
    with configured(spark, {MAX_TASK_ROWS.key: "100"}):
        trading.trailing_vwap(spark, small_dir).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    operators = re.findall(r"\b(Generate|Exchange) ", plan_above_scan)
    assert operators == ["Generate", "Exchange", "Generate"]


@pytest.mark.parametrize("burst", [0, 80], ids=["calm", "bursting"])
def test_trailing_vwap_spans_time_partitions_and_skips_invalid_ticks(spark, burst):
    rng = random.Random(8)
    events = [(rng.randrange(400), rng.choice("AAAAAAAABBC")) for _ in range(500)]
    trades = [
        make_tick(
            n,
            time_after_open(seconds=second),
            rng.uniform(1, 9),
            rng.randrange(1, 99),
            symbol,
        )
        for n, (second, symbol) in enumerate(events + [(159, "B")] * burst)
    ]
    trades.append(make_tick(None, time_after_open(), 3.0))
    # Synthetic ticks, each with an invalid value in one column.
    invalid_ticks = [
        make_tick(-1, None, 1.0),
        make_tick(-2, time_after_open(), NAN),
        make_tick(-3, time_after_open(), 1.0, volume=None),
        make_tick(-4, time_after_open(), 1.0, volume=0),
        make_tick(-5, time_after_open(), 1.0, symbol=None),
    ]

    def compute_expected_row(seq, symbol, ts, price, *_):
        window = [
            (p, v)
            for _, s, t, p, v, *_ in trades
            if s == symbol and ts - SPAN <= t <= ts
        ]
        volume = sum(v for _, v in window)
        return (
            seq,
            symbol,
            ts,
            price,
            len(window),
            volume,
            sum(p * v for p, v in window) / volume,
        )

    ticks = frame(SCHEMAS["trade_ticks"], trades + trades[::5] + invalid_ticks)
    settings = {
        MAX_TASK_ROWS.key: "100",
        MIN_SLICE_ROWS.key: "32",
        "spark.sql.shuffle.partitions": "24",
    }
    with configured(spark, settings):
        assert_rows(
            trailing_vwap(ticks, SPAN),
            [compute_expected_row(*trade) for trade in trades],
        )
        assert_rows(trailing_vwap(ticks.limit(0), SPAN), [])


def test_time_partitioning_preserves_null_keys_null_timestamps_and_duplicates(
    spark, at_any_size
):
    times = [
        None,
        time_after_open(days=-30_000),
        *[time_after_open(seconds=2 * n) for n in range(100)],
    ]
    values = [
        (key, ts, n % 7 or None) for key in ("a", None) for n, ts in enumerate(times)
    ]
    df = frame(
        "key string, ts timestamp_ntz, value int", values * 2 + values[-1:] * 200
    )

    def compute_sums():
        return trailing_sums(df, ["key"], "ts", SPAN, {"sum": F.col("value")})

    expected = compute_sums().collect()
    slice_rows = min(MIN_SLICE_ROWS.get(spark), 200)
    with configured(
        spark, {MAX_TASK_ROWS.key: "100", MIN_SLICE_ROWS.key: str(slice_rows)}
    ):
        assert_rows(compute_sums(), expected)


def test_skewed_key_is_split_into_partitions_within_task_row_limit(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    time = F.timestamp_seconds(F.col("id") / 1000)
    df = spark.range(80_000).select(key.alias("key"), time.alias("ts"))
    with configured(spark, {MAX_TASK_ROWS.key: "10000", MIN_SLICE_ROWS.key: "2000"}):
        sums_df = trailing_sums(df, ["key"], "ts", SPAN, {"n": F.lit(1)})
        partition_stats = (
            sums_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
    assert len(partition_stats) > 16 and max(row[1] for row in partition_stats) < 10_000
