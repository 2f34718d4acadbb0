"""Test streaming jobs with multiple input batches, stopping and restarting after each batch."""

from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import (
    time_after_open,
    configured,
    nth_day,
    append_raw_file,
    make_daily_price,
    make_quote,
    make_tick,
)
from tests.comparing import assert_rows
from tickloom.market.bars import sliding_stats
from tickloom.session import MAX_TASK_ROWS, MIN_SLICE_ROWS
from tickloom.sources.commits import RETAINED_VERSIONS, CommitLog
from tickloom.sources.files import read_table
from tickloom.streaming import archive, live_tables, surveillance, windows


class StreamDirs:
    """Input, output and checkpoint directories for a streaming job under test."""

    def __init__(self, root: Path):
        self.ticks = f"{root}/ticks"
        self.quotes = f"{root}/quotes"
        self.output = f"{root}/output"
        self.checkpoint = f"{root}/checkpoint"

    def receive(self, ticks=(), quotes=()):
        append_raw_file(self.ticks, "trade_ticks", ticks)
        append_raw_file(self.quotes, "book_quotes", quotes)

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash right after writing output."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def folders(tmp_path):
    return StreamDirs(tmp_path)


def test_bars_include_late_ticks_within_watermark_and_emit_exactly_once(spark, folders):
    def process_batch(*ticks):
        folders.receive(ticks)
        query = windows.stream_bars(
            spark, folders.ticks, folders.output, folders.checkpoint
        )
        query.awaitTermination()
        return read_table(spark, folders.output, schema=windows.BAR_SCHEMA)

    pending_tick = make_tick(2, time_after_open(seconds=70), 20.0)
    watermark_tick = make_tick(
        3, time_after_open(minutes=61, seconds=30), 1.0, symbol="B"
    )
    invalid_tick = make_tick(4, time_after_open(days=9), -1.0)
    first_bar = ("A", time_after_open(), 10.0, 10.0, 10.0, 10.0, 100, 1)
    assert_rows(
        process_batch(
            make_tick(1, time_after_open(), 10.0),
            pending_tick,
            watermark_tick,
            invalid_tick,
        ),
        [first_bar],
    )

    dropped_tick = make_tick(5, time_after_open(seconds=59), 99.0)
    accepted_tick = make_tick(6, time_after_open(seconds=60), 21.0)
    bars = process_batch(
        dropped_tick,
        accepted_tick,
        pending_tick,
        make_tick(7, time_after_open(minutes=62), 1.0, symbol="B"),
    )
    expected = [
        first_bar,
        ("A", time_after_open(minutes=1), 21.0, 21.0, 20.0, 20.0, 200, 2),
    ]
    assert_rows(bars, expected)
    folders.forget_last_commit()
    assert_rows(process_batch(), expected)


def test_sliding_windows_resume_after_restart(spark, folders):
    first_tick = make_tick(1, time_after_open(), 10.0)
    second_batch = [
        first_tick,
        make_tick(2, time_after_open(minutes=10), 14.0),
        make_tick(3, time_after_open(minutes=80), 1.0, symbol="B"),
    ]
    for ticks in ([first_tick], second_batch):
        folders.receive(ticks)
        windows.stream_sliding_stats(
            spark, folders.ticks, folders.output, folders.checkpoint
        ).awaitTermination()

    expected = [
        ("A", time_after_open(minutes=-20), 1, 100, 10.0, 10.0, 10.0, None),
        ("A", time_after_open(minutes=-10), 2, 200, 12.0, 10.0, 14.0, 8**0.5),
    ]
    assert_rows(read_table(spark, folders.output), expected)


def test_late_tick_is_counted_once_in_open_windows(spark, folders):
    first_tick = make_tick(1, time_after_open(minutes=1), 10.0)
    late_tick = make_tick(2, time_after_open(minutes=5), 12.0)
    for minutes, ticks in [
        (71, [first_tick]),
        (200, [late_tick, late_tick, first_tick]),
    ]:
        folders.receive(
            [
                *ticks,
                make_tick(minutes, time_after_open(minutes=minutes), 1.0, symbol="B"),
            ]
        )
        windows.stream_sliding_stats(
            spark, folders.ticks, folders.output, folders.checkpoint
        ).awaitTermination()
    window_counts = (
        read_table(spark, folders.output)
        .filter("symbol = 'A'")
        .select("span_start", "n_ticks")
    )
    assert_rows(
        window_counts,
        [
            (time_after_open(minutes=-20), 1),
            (time_after_open(minutes=-10), 2),
            (time_after_open(), 2),
        ],
    )


@pytest.mark.parametrize(
    "crowd",
    [
        [],
        [make_tick(-n, time_after_open(seconds=n), 5.0 + n % 7) for n in range(1, 900)],
        [make_tick(-n, time_after_open(), 5.0 + n % 7) for n in range(1, 900)],
        [make_tick(-1, time_after_open(), 5.0)] * 900,
    ],
    ids=["even", "one symbol", "one instant", "one tick replayed"],
)
def test_backlog_is_aggregated_in_small_partitions_splitting_only_skewed_symbols(
    spark, folders, monkeypatch, crowd
):
    captured_rows = []

    def sliding_stats_spy(clean_df, length, step):
        captured_rows.extend(
            clean_df.withColumn("task", F.spark_partition_id()).collect()
        )
        return sliding_stats(clean_df, length, step)

    uniform_ticks = [
        make_tick(n, time_after_open(seconds=n), 10.0 + n % 13, symbol=f"S{n % 300}")
        for n in range(1_500)
    ]
    folders.receive(
        [
            *uniform_ticks,
            *uniform_ticks[::9],
            *crowd,
            make_tick(9_999, time_after_open(hours=3), 1.0),
        ]
    )
    monkeypatch.setattr(windows, "sliding_stats", sliding_stats_spy)
    with configured(spark, {MAX_TASK_ROWS.key: "60", MIN_SLICE_ROWS.key: "20"}):
        windows.stream_sliding_stats(
            spark, folders.ticks, folders.output, folders.checkpoint
        ).awaitTermination()

    assert (
        max(Counter(row.task for row in captured_rows).values())
        <= len(captured_rows) / 8
    )
    assert (
        len({(row.symbol, row.task) for row in captured_rows if row.symbol != "A"})
        == 300
    )
    finalized_ticks = read_table(spark, folders.ticks).filter("seq != 9999").distinct()
    batch_result = sliding_stats(
        finalized_ticks, timedelta(minutes=30), timedelta(minutes=10)
    )
    assert_rows(read_table(spark, folders.output), batch_result.collect())


def test_failure_between_write_and_commit_does_not_duplicate_bars(
    spark, folders, monkeypatch
):
    def run_stream():
        query = windows.stream_bars(
            spark, folders.ticks, folders.output, folders.checkpoint
        )
        query.awaitTermination()

    folders.receive(
        [
            make_tick(1, time_after_open(), 10.0),
            make_tick(2, time_after_open(hours=2), 11.0),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(CommitLog, "publish")
        run_stream()
    assert read_table(spark, folders.output).count() == 1
    run_stream()
    assert read_table(spark, folders.output).count() == 1


def test_state_is_bounded_by_watermark_and_written_incrementally(spark, folders):
    def make_minute_ticks(start: int, stop: int):
        return [
            make_tick(minute, time_after_open(minutes=minute), 10.0)
            for minute in range(start, stop)
        ]

    state_dir = Path(folders.checkpoint, "waiting")
    written_counts = {}
    folders.receive(make_minute_ticks(-5_000, 0))
    with configured(spark, {RETAINED_VERSIONS.key: "2"}):
        query = windows.stream_bars(
            spark,
            folders.ticks,
            folders.output,
            folders.checkpoint,
            every=timedelta(seconds=0.01),
        )
        try:
            for start in range(0, 20 * 15, 15):
                query.processAllAvailable()
                retained_counts = {
                    path: ds.dataset(path).count_rows()
                    for path in state_dir.glob("data/*")
                }
                assert (
                    len(retained_counts) <= 6
                    and len(list(state_dir.glob("commits/*.json"))) <= 2
                )
                written_counts |= retained_counts
                folders.receive(make_minute_ticks(start, start + 15))
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(written_counts.values()) == [15] * 19 + [61]
    bars = read_table(spark, folders.output).select("ts", "n_ticks")
    assert_rows(
        bars, [(time_after_open(minutes=minute), 1) for minute in range(-5_000, 239)]
    )


def test_writes_per_batch_stay_bounded_at_constant_input_rate(spark, folders, tmp_path):
    def append_batch(batch_idx: int):
        times = {
            minute: time_after_open(minutes=minute)
            for minute in range(20 * batch_idx, 20 * batch_idx + 20, 4)
        }
        ticks = [make_tick(n, time, 20.0) for n, time in times.items()]
        folders.receive(
            ticks, [make_quote(n, time, 9.0, 11.0) for n, time in times.items()]
        )

    append_batch(0)
    ticks = folders.ticks
    quotes = folders.quotes
    root = str(tmp_path)
    prices = append_raw_file(
        tmp_path / "prices", "daily_prices", [make_daily_price(1, nth_day(0), 10.0)]
    )
    jobs = {
        "archive": partial(
            archive.stream_tick_archive, spark, ticks, f"{root}/archive/clean"
        ),
        "latest": partial(live_tables.stream_latest_quotes, spark, quotes),
        "alerts": partial(live_tables.stream_price_alerts, spark, ticks, prices),
        "outside": partial(
            surveillance.stream_trades_outside_quote, spark, ticks, quotes
        ),
    }
    max_rows_by_job = {"archive": 5, "latest": 1, "alerts": 1, "outside": 15}
    seen_files = set()
    with configured(
        spark, {RETAINED_VERSIONS.key: "2", "spark.sql.shuffle.partitions": "1"}
    ):
        streams = [
            job(
                f"{root}/{name}/output",
                f"{root}/{name}/checkpoint",
                every=timedelta(seconds=0.05),
            )
            for name, job in jobs.items()
        ]
        try:
            for batch_idx in range(20):
                if batch_idx:
                    append_batch(batch_idx)
                for query, (name, max_rows) in zip(streams, max_rows_by_job.items()):
                    query.processAllAvailable()
                    new_files = (
                        set((tmp_path / name).rglob("part-*.parquet")) - seen_files
                    )
                    seen_files |= new_files
                    assert (
                        0
                        < sum(ds.dataset(file).count_rows() for file in new_files)
                        <= max_rows
                    )
                    # The one-hour watermark delay spans five input batches, and each feed may get its own micro-batch.
                    assert len(list((tmp_path / name).rglob("write=*"))) <= 10
                    assert len(list((tmp_path / name).rglob("commits/*.json"))) <= 2
        finally:
            for query in streams:
                query.stop()


def test_late_ticks_extend_and_merge_bursts_of_any_length(spark, folders):
    def process_batch(watermark_seconds: int, *tick_seconds: int):
        ticks = [
            make_tick(second, time_after_open(seconds=second), 1.0 + second)
            for second in tick_seconds
        ]
        folders.receive(
            [
                *ticks,
                make_tick(
                    -watermark_seconds,
                    time_after_open(hours=1, seconds=watermark_seconds),
                    1.0,
                    symbol="B",
                ),
            ]
        )
        windows.stream_trade_bursts(
            spark, folders.ticks, folders.output, folders.checkpoint
        ).awaitTermination()
        return read_table(spark, folders.output, schema=windows.BURST_SCHEMA)

    single_tick_burst = ("A", time_after_open(), time_after_open(), 1.0, 1.0, 1, 100)
    assert_rows(process_batch(130, 0, 61, 121, 241), [single_tick_burst])
    assert_rows(process_batch(300, 30, 121, 181, 241), [single_tick_burst])
    folders.forget_last_commit()
    merged_burst = (
        "A",
        time_after_open(seconds=61),
        time_after_open(seconds=301),
        62.0,
        302.0,
        5,
        500,
    )
    assert_rows(process_batch(361, 301, 362), [single_tick_burst, merged_burst])


def test_archive_accepts_late_ticks_and_deduplicates_replays(spark, folders, tmp_path):
    quarantine = f"{tmp_path}/quarantine"

    def process_batch(*ticks):
        folders.receive(ticks)
        archive.stream_tick_archive(
            spark, folders.ticks, folders.output, quarantine, folders.checkpoint
        ).awaitTermination()

    first_tick = make_tick(1, time_after_open(), 10.0)
    null_price_tick = make_tick(2, time_after_open(), None)
    process_batch(
        first_tick,
        first_tick,
        null_price_tick,
        make_tick(3, time_after_open(days=9), 11.0),
    )
    folders.forget_last_commit()
    process_batch(
        first_tick,
        null_price_tick,
        make_tick(4, time_after_open(), 10.0),
        make_tick(5, time_after_open(), None, symbol=None),
    )

    archived = read_table(spark, folders.output).select("seq", "trade_date")
    assert_rows(
        archived,
        [
            (1, time_after_open().date()),
            (3, time_after_open(days=9).date()),
            (4, time_after_open().date()),
        ],
    )
    rejected = read_table(spark, quarantine).select("seq", "reason")
    assert_rows(rejected, [(2, "bad_price"), (5, "no_key")])


def test_late_quote_does_not_overwrite_newer_quote(spark, folders):
    def process_batch(*quotes):
        folders.receive(quotes=quotes)
        live_tables.stream_latest_quotes(
            spark, folders.quotes, folders.output, folders.checkpoint
        ).awaitTermination()
        table = live_tables.open_latest_quotes_table(spark, folders.output)
        return dict(table.read().select("symbol", "quote_id").collect())

    other_symbol_quote = make_quote(1, time_after_open(), 1.0, 2.0, symbol="B")
    assert process_batch(
        make_quote(5, time_after_open(), 1.0, 2.0), other_symbol_quote
    ) == {"A": 5, "B": 1}
    late_quote = make_quote(9, time_after_open(seconds=-1), 1.0, 2.0)
    crossed_quote = make_quote(10, time_after_open(days=1), 3.0, 2.0)
    assert process_batch(late_quote, crossed_quote) == {"A": 5, "B": 1}
    assert process_batch(make_quote(6, time_after_open(), 2.0, 2.0)) == {"A": 6, "B": 1}


def test_alerts_are_upserted_while_stream_runs(spark, folders, tmp_path):
    price_rows = [
        make_daily_price(1, nth_day(0), 50.0),
        make_daily_price(2, nth_day(1), 10.0),
    ]
    prices = append_raw_file(tmp_path / "prices", "daily_prices", price_rows)
    tick_without_close = make_tick(4, time_after_open(), 1.0, symbol="B")
    folders.receive(
        [
            make_tick(2, time_after_open(hours=1), 12.0),
            make_tick(3, time_after_open(), 10.5),
            tick_without_close,
        ]
    )
    trigger_interval = timedelta(seconds=0.1)
    query = live_tables.stream_price_alerts(
        spark,
        folders.ticks,
        prices,
        folders.output,
        folders.checkpoint,
        every=trigger_interval,
    )

    def read_alerts():
        query.processAllAvailable()
        alerts_df = live_tables.open_alerts_table(spark, folders.output).read()
        return alerts_df.select(
            "direction", "first_seq", "first_price", "extreme_price"
        )

    try:
        assert_rows(read_alerts(), [("up", 2, 12.0, 12.0)])
        folders.receive(
            [
                make_tick(1, time_after_open(), 11.0),
                make_tick(5, time_after_open(hours=2), 15.0),
                make_tick(6, time_after_open(), 9.0),
            ]
        )
        assert_rows(read_alerts(), [("up", 1, 11.0, 15.0), ("down", 6, 9.0, 9.0)])
    finally:
        query.stop()


def test_trade_is_evaluated_only_after_both_feed_watermarks_pass_it(spark, folders):
    def process_batch(ticks=(), quotes=()):
        folders.receive(ticks, quotes)
        surveillance.stream_trades_outside_quote(
            spark, folders.ticks, folders.quotes, folders.output, folders.checkpoint
        ).awaitTermination()
        reports = read_table(spark, folders.output, schema=surveillance.REPORT_SCHEMA)
        return sorted(reports.select("seq", "quote_id", "breach").collect())

    early_trade = make_tick(1, time_after_open(seconds=30), 12.0)
    trade_at_watermark = make_tick(2, time_after_open(seconds=70), 8.0)
    trades = [
        early_trade,
        trade_at_watermark,
        make_tick(3, time_after_open(hours=5), 10.0),
    ]
    assert process_batch(trades, [make_quote(1, time_after_open(), 5.0, 15.0)]) == []

    late_quote = make_quote(2, time_after_open(seconds=10), 9.0, 11.0)
    watermark_quote = make_quote(3, time_after_open(seconds=3670), 9.0, 11.0)
    assert process_batch(quotes=[late_quote, watermark_quote]) == [(1, 2, "above")]
    folders.forget_last_commit()
    final_reports = process_batch(
        trades, [make_quote(4, time_after_open(hours=2), 9.0, 11.0)]
    )
    assert final_reports == [(1, 2, "above"), (2, 2, "below")]
    assert (
        process_batch([make_tick(9, time_after_open(seconds=20), 99.0)])
        == final_reports
    )
    assert_rows(read_table(spark, f"{folders.output}-late").select("seq"), [(1,), (9,)])


def test_hot_symbol_backlog_is_matched_in_at_most_four_scans(spark, folders):
    times = {n: time_after_open(seconds=30 * n) for n in range(2_000)}
    trades = [make_tick(n, time, 20.0) for n, time in times.items()]
    quotes = [make_quote(n, time, 9.0, 11.0) for n, time in times.items()]
    folders.receive(trades, quotes)
    with configured(spark, {MIN_SLICE_ROWS.key: "100"}):
        query = surveillance.stream_trades_outside_quote(
            spark, folders.ticks, folders.quotes, folders.output, folders.checkpoint
        )
        query.awaitTermination()
    # One scan each to compute the watermark, detect bursts, match quotes and store pending rows.
    assert sum(batch.numInputRows for batch in query.recentProgress) <= 4 * len(
        trades + quotes
    )
    reports = read_table(spark, folders.output).select("seq", "quote_id")
    assert_rows(reports, [(n, n) for n in range(1_999 - 120)])


def test_duplicate_and_invalid_rows_add_no_reports(spark, folders, at_any_size):
    # Synthetic feeds with deliberately invalid rows.
    trade_above_ask = make_tick(1, time_after_open(seconds=5), 12.0)
    prevailing_quote = make_quote(2, time_after_open(), 9.0, 11.0)
    trades = [
        *[trade_above_ask] * 20,
        *[make_tick(None, time_after_open(seconds=60), 8.0)] * 2,
        make_tick(2, time_after_open(seconds=60, microseconds=1), 12.0),
        make_tick(3, time_after_open(), 12.0, symbol=None),
        make_tick(4, None, 12.0),
        make_tick(5, time_after_open(), None),
        make_tick(6, time_after_open(), 12.0, symbol="B"),
        make_tick(7, time_after_open(hours=2), 12.0),
    ]
    quotes = [
        make_quote(1, time_after_open(), 1.0, 99.0),
        *[prevailing_quote] * 20,
        make_quote(3, time_after_open(seconds=1), None, 99.0),
        make_quote(4, time_after_open(), 9.0, 11.0, symbol=None),
        make_quote(None, time_after_open(), 9.0, 11.0, symbol="B"),
        make_quote(5, time_after_open(hours=2), 9.0, 11.0),
    ]
    folders.receive(trades, quotes)
    surveillance.stream_trades_outside_quote(
        spark, folders.ticks, folders.quotes, folders.output, folders.checkpoint
    ).awaitTermination()
    reports = read_table(spark, folders.output).select("seq", "quote_id", "breach")
    assert_rows(reports, [(1, 2, "above"), (None, 2, "below"), (6, None, "above")])
