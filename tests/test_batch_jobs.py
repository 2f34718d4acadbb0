"""Test batch job outputs, idempotency and crash recovery."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.building import (
    time_after_open,
    nth_day,
    append_raw_file,
    make_daily_price,
    frame,
    make_tick,
)
from tests.comparing import assert_rows
from tickloom import cli
from tickloom.jobs import bar_tables, ingest, memberships, price_history
from tickloom.sources import filesystem
from tickloom.sources.catalog import table_path
from tickloom.sources.files import FORMATS, read_table, write_table

FIRST_DAY = time_after_open().date()
SECOND_DAY = time_after_open(days=1).date()
# Synthetic export files; the last line has a deliberately invalid date.
EXPORT_LINES = [
    (1, "good.csv", 1, "symbol,trade_date,open,high,low,close,volume"),
    (2, "good.csv", 2, " a , 20240101 ,2,2,2,2,10"),
    (3, "bad.csv", 1, "B,20240202,3,3,3,3,20"),
    (4, "bad.csv", 2, "B,20240230,3,3,3,3,20"),
]


def list_subdirs(path: Path) -> list[str]:
    return sorted(entry.name for entry in path.iterdir() if entry.is_dir())


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise SimulatedCrash


def test_daily_bars_are_partitioned_by_date_and_not_overwritten(spark, tmp_path):
    rows = [
        make_tick(2, time_after_open(), 11.0),
        make_tick(1, time_after_open(), 10.0, None),
        make_tick(3, time_after_open(hours=1), 9.0),
    ]
    rows += [
        rows[0],
        make_tick(4, time_after_open(hours=2), 0.0),
        make_tick(5, time_after_open(days=1), 18.0),
    ]
    ticks_path = append_raw_file(tmp_path / "ticks", "trade_ticks", rows)
    output_path = tmp_path / "bars"
    expected = [
        ("A", FIRST_DAY, 10.0, 11.0, 9.0, 9.0, 200, 3, None, None),
        ("A", SECOND_DAY, 18.0, 18.0, 18.0, 18.0, 100, 1, 1.0, None),
    ]
    assert_rows(
        bar_tables.build_daily_bars(spark, ticks_path, str(output_path)), expected
    )
    assert list_subdirs(output_path) == [
        f"trade_date={FIRST_DAY}",
        f"trade_date={SECOND_DAY}",
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        bar_tables.build_daily_bars(spark, ticks_path, str(output_path))


def test_refresh_applies_each_batch_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    late_open_tick = make_tick(
        2, time_after_open(), 8.0, received_at=time_after_open(days=1)
    )
    rows = [
        make_tick(1, time_after_open(hours=1), 10.0),
        late_open_tick,
        late_open_tick,
        make_tick(3, time_after_open(days=1), 12.0),
    ]
    ticks_path = append_raw_file(tmp_path / "ticks", "trade_ticks", rows)
    bars_path = f"{tmp_path}/bars"
    initial_bars = bar_tables.refresh_daily_bars(
        spark, ticks_path, bars_path, through=FIRST_DAY
    )
    assert_rows(
        initial_bars, [("A", FIRST_DAY, 10.0, 10.0, 10.0, 10.0, 100, 1, 1, FIRST_DAY)]
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "publish_json", stop)
        bar_tables.refresh_daily_bars(spark, ticks_path, bars_path, SECOND_DAY)
    expected = [
        ("A", FIRST_DAY, 8.0, 10.0, 8.0, 10.0, 200, 2, 2, SECOND_DAY),
        ("A", SECOND_DAY, 12.0, 12.0, 12.0, 12.0, 100, 1, 1, SECOND_DAY),
    ]
    for _ in range(2):
        assert_rows(
            bar_tables.refresh_daily_bars(spark, ticks_path, bars_path, SECOND_DAY),
            expected,
        )


def test_strict_load_writes_no_records_from_rejected_file(spark, tmp_path):
    exports_path = append_raw_file(tmp_path / "exports", "export_lines", EXPORT_LINES)
    report = ingest.load_exports_strict(spark, exports_path, f"{tmp_path}/out")
    assert_rows(
        report, [("good.csv", 1, 0, None, True, 10), ("bad.csv", 2, 1, 2, False, None)]
    )
    assert list_subdirs(tmp_path / "out/records") == ["trade_date=2024-01-01"]
    records, rejected = (
        read_table(spark, f"{tmp_path}/out/{x}") for x in ("records", "refusals")
    )
    assert_rows(records, [(2, "A", 2.0, 2.0, 2.0, 2.0, 10, nth_day(0))])
    assert_rows(rejected, [(*EXPORT_LINES[3], "date")])


def test_reloading_exports_adds_only_new_lines(spark, tmp_path):
    exports_path = append_raw_file(tmp_path / "exports", "export_lines", EXPORT_LINES)
    output_path = f"{tmp_path}/out"
    ingest.load_exports_with_quarantine(spark, exports_path, output_path)
    append_raw_file(
        exports_path, "export_lines", [(5, "new.csv", 1, EXPORT_LINES[1][3])]
    )
    lines = ingest.load_exports_with_quarantine(spark, exports_path, output_path)
    assert_rows(
        lines.select("line_id", "verdict"),
        [(2, "ok"), (3, "ok"), (4, "date"), (5, "ok")],
    )
    assert_rows(
        read_table(spark, f"{output_path}/quarantine"), [(*EXPORT_LINES[3], "date")]
    )


def test_invalid_responses_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic responses; the second is deliberately truncated.
    valid_payload = '{"code":0,"data":{"fields":["trade_date","symbol"],"items":[["20240101","A"]]}}'
    payloads = [
        valid_payload,
        valid_payload[:-1],
        None,
        '{"code":429}',
        '{"code":0,"data":null}',
    ]
    rows = [
        (response_id, time_after_open(), payload)
        for response_id, payload in enumerate(payloads)
    ]
    responses_path = append_raw_file(tmp_path / "responses", "saved_responses", rows)
    closes = ingest.load_responses(spark, responses_path, f"{tmp_path}/out")
    assert_rows(closes, [("A", nth_day(0), None, None, 0)])
    quarantined = read_table(spark, f"{tmp_path}/out/unusable").select(
        "response_id", "problem"
    )
    assert_rows(
        quarantined,
        [(1, "malformed"), (2, "malformed"), (3, "error_code"), (4, "no_data")],
    )


def test_conversion_distinguishes_empty_and_null_partition_values(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, "NV")]
    write_table(frame("id int, venue string", rows), f"{tmp_path}/in")
    converted = ingest.convert_formats(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", ["venue"]
    )
    assert_rows(
        converted, [(file_format, *row) for file_format in FORMATS for row in rows]
    )
    assert "venue=NV" in list_subdirs(tmp_path / "out/csv")


def test_history_merge_recovers_from_crash_and_ignores_stale_exports(
    spark, tmp_path, monkeypatch
):
    price_rows = [
        make_daily_price(1, nth_day(0), 1.0),
        make_daily_price(2, nth_day(-40), 7.0),
    ]
    prices_path = append_raw_file(tmp_path / "prices", "daily_prices", price_rows)
    history_path = f"{tmp_path}/history"
    exports_path = append_raw_file(tmp_path / "exports", "export_lines", EXPORT_LINES)
    stale_path = append_raw_file(
        tmp_path / "stale", "export_lines", [(0, "old.csv", 1, "A,20240101,5,5,5,5,1")]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(price_history, "checked_export_lines", stop)
        price_history.merge_price_history(
            spark, prices_path, exports_path, history_path
        )

    expected = [
        ("A", nth_day(-40), 7.0, 7.0, 7.0, 7.0, 100, "kept"),
        ("A", nth_day(0), 2.0, 2.0, 2.0, 2.0, 10, "replaced"),
        ("B", nth_day(32), 3.0, 3.0, 3.0, 3.0, 20, "inserted"),
    ]
    for source_path in (exports_path, exports_path, stale_path):
        assert_rows(
            price_history.merge_price_history(
                spark, prices_path, source_path, history_path
            ),
            expected,
        )


def test_cli_runs_job(tmp_path, capsys):
    rows = [
        make_tick(1, time_after_open(), 12.5),
        make_tick(2, time_after_open(days=1), 13.5),
    ]
    ticks_path = append_raw_file(tmp_path / "ticks", "trade_ticks", rows)
    options = [
        "--ticks",
        ticks_path,
        "--table",
        f"{tmp_path}/bars",
        "--through",
        str(FIRST_DAY),
    ]
    cli.main(["refresh_daily_bars", *options])
    stdout = capsys.readouterr().out
    assert "12.5" in stdout and "13.5" not in stdout


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    cli.main(
        ["query", "trade_value_histogram", small_dir, "--output", f"{tmp_path}/out"]
    )
    assert read_table(spark, f"{tmp_path}/out").count() == 42


def test_checked_prices_are_published_or_quarantined_once(spark, odd_dir, tmp_path):
    tables = ("daily_prices", "instruments", "trade_calendar", "corporate_actions")
    input_paths = [table_path(odd_dir, table) for table in tables]
    for _ in range(2):
        check_results = price_history.publish_checked_prices(
            spark, *input_paths, str(tmp_path)
        )
    published = read_table(spark, f"{tmp_path}/published")
    valid = read_table(spark, input_paths[0]).join(
        check_results.filter("published"), "record_id", "semi"
    )
    assert_rows(published, valid.collect())
    invalid = check_results.filter("NOT published").drop("published")
    quarantined = read_table(spark, f"{tmp_path}/quarantine")
    assert_rows(quarantined.select(invalid.columns), invalid.collect())


def test_index_memberships_are_opened_extended_and_closed_per_snapshot(spark, tmp_path):
    def apply_snapshot(day_offset: int, *symbols: str):
        rows = [
            ("IX", nth_day(day_offset), symbol, float(day_offset)) for symbol in symbols
        ]
        weights_path = append_raw_file(tmp_path / "weights", "index_weights", rows)
        intervals = memberships.update_memberships(
            spark, weights_path, f"{tmp_path}/stays"
        )
        return intervals.drop("index_code")

    apply_snapshot(0, "A", "B")
    apply_snapshot(10, "A")
    expected = [
        ("A", nth_day(0), None, 3, 20.0),
        ("B", nth_day(0), nth_day(10), 1, None),
        ("B", nth_day(20), None, 1, 20.0),
    ]
    for _ in range(2):
        assert_rows(apply_snapshot(20, "A", "B"), expected)
    with pytest.raises(ValueError, match="came after"):
        apply_snapshot(15, "C")
