"""Test file reads and writes, and shared directory resolution."""

import shutil
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.building import time_after_open, configured, nth_day, frame, make_tick
from tests.comparing import assert_rows
from tickloom import session
from tickloom.sources import filesystem
from tickloom.sources.catalog import SCHEMAS, load, read_raw
from tickloom.sources.commits import RETAINED_VERSIONS
from tickloom.sources.files import (
    FORMATS,
    append_new_rows,
    filter_new_rows,
    read_table,
    write_and_read_back,
    write_table,
)
from tickloom.sources.versioned import VersionedTable

COUNTS_SCHEMA = "key string, part date, n bigint"


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_special_characters_and_timestamps(tmp_path, file_format):
    tokens = ["", '"', "\\", "\n", "\r", " ", ",", "\t", "NULL", "\x00", "#", "\ufeff"]
    tokens.append("\N{CHART WITH UPWARDS TREND}")
    texts = [None, *map("".join, product(tokens, repeat=3))]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [(text, i, timestamp, texts[-i]) for i, text in enumerate(texts)]
    df = frame("first string, id int, ts timestamp_ntz, last string", rows)
    assert_rows(write_and_read_back(df, f"{tmp_path}/out", file_format), rows)


# Deliberately malformed records: a wrong type, an extra field, swapped columns and a truncated line.
@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("csv", "id,name\n1,a\nx,b\n"),
        ("csv", "id,name\n1,a,surplus\n"),
        ("csv", "name,id\n1,2\n"),
        ("json", '{"id": 1}\n{"id": 2, "name": "cu\n'),
    ],
)
def test_read_fails_on_malformed_record(spark, tmp_path, file_format, content):
    (tmp_path / "table").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(
            spark, f"{tmp_path}/table", file_format, "id int, name string"
        ).collect()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_read_raw_supports_text_formats(spark, odd_dir, tmp_path, file_format):
    ticks = load(spark, odd_dir, "trade_ticks")
    path = f"{tmp_path}/ticks.{file_format}"
    write_table(ticks, path, file_format)
    assert_rows(read_raw(spark, path, "trade_ticks"), ticks.collect())


def test_csv_without_free_text_is_split_across_partitions(spark, tmp_path):
    rows = [make_tick(n, time_after_open(), 1.0) for n in range(200)]
    path = f"{tmp_path}/ticks.csv"
    write_table(frame(SCHEMAS["trade_ticks"], rows).coalesce(1), path, "csv")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        ticks = read_raw(spark, path, "trade_ticks")
        assert ticks.select(F.spark_partition_id()).distinct().count() > 2
        assert_rows(ticks, rows)


def test_text_formats_require_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="schema"):
        read_table(spark, str(tmp_path), "csv")


def test_overwrite_is_opt_in_and_backs_up_existing_output(spark, tmp_path):
    path = f"{tmp_path}/out"
    old_rows = [("a", nth_day(0), 1)]
    new_rows = [("b", nth_day(1), 2)]
    write_table(frame(COUNTS_SCHEMA, old_rows), path, partition_by=["part"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(frame(COUNTS_SCHEMA, new_rows), path, partition_by=["part"])
    assert_rows(
        write_and_read_back(
            frame(COUNTS_SCHEMA, new_rows), path, partition_by=["part"], overwrite=True
        ),
        new_rows,
    )
    (backup_path,) = tmp_path.glob("out.replaced-*")
    assert_rows(
        read_table(spark, str(backup_path)).select("key", "part", "n"), old_rows
    )


def test_repeated_append_adds_only_new_keys(spark, tmp_path):
    path = f"{tmp_path}/out"
    rows = [("a", nth_day(0), 1), ("b", None, 2), ("c", nth_day(0), 3)]
    append_new_rows(frame(COUNTS_SCHEMA, rows[:2]), path, "key", "part")
    append_new_rows(frame(COUNTS_SCHEMA, rows), path, "key", "part")
    assert_rows(read_table(spark, path).select("key", "part", "n"), rows)


def test_filter_new_rows_prunes_partitions_and_pushes_down_key_range(
    spark, tmp_path, capsys
):
    path = f"{tmp_path}/out"
    rows = [("a", nth_day(n), n) for n in range(3)]
    write_table(frame(COUNTS_SCHEMA, rows), path, partition_by=["part"])
    result = filter_new_rows(
        frame(COUNTS_SCHEMA, [rows[1], ("b", nth_day(1), 7)]), path, ["n"], "part"
    )
    assert {Path(file).parent.name for file in result.inputFiles()} == {
        f"part={nth_day(1)}"
    }
    result.explain("formatted")
    assert "GreaterThanOrEqual(n,1), LessThanOrEqual(n,7)" in capsys.readouterr().out
    assert_rows(result, [("b", nth_day(1), 7)])


def test_append_ignores_uncommitted_files_from_interrupted_write(spark, tmp_path):
    rows = [("a", nth_day(0), 1)]
    write_table(frame(COUNTS_SCHEMA, rows), f"{tmp_path}/task")
    task_output_dir = tmp_path / "out/_temporary/0/task_202401010000_0001_m_000000"
    shutil.copytree(tmp_path / "task", task_output_dir)
    append_new_rows(frame(COUNTS_SCHEMA, rows), f"{tmp_path}/out", "key")
    assert_rows(read_table(spark, f"{tmp_path}/out"), rows)


def add_up(rows):
    return rows.groupBy("key", "part").agg(F.sum("n").alias("n"))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")
    assert not table.exists and table.read().isEmpty()
    table.upsert(
        frame(
            COUNTS_SCHEMA,
            [("a", nth_day(0), 1), ("a", nth_day(1), 1), ("b", nth_day(1), 1)],
        ),
        add_up,
    )
    old_dirs = set(table.folders)
    old_snapshot = table.read()
    table.upsert(
        frame(COUNTS_SCHEMA, [("a", nth_day(1), 5)]), add_up, progress={"batch": 2}
    )

    reopened = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")
    assert_rows(
        reopened.read(),
        [("a", nth_day(0), 1), ("a", nth_day(1), 6), ("b", nth_day(1), 1)],
    )
    assert reopened.progress == {"batch": 2}
    assert [
        Path(reused_dir).name for reused_dir in old_dirs & set(reopened.folders)
    ] == [f"part={nth_day(0)}"]
    assert old_snapshot.agg(F.sum("n")).first()[0] == 3


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part").replace(
        frame(COUNTS_SCHEMA, [("a", nth_day(0), 1)])
    )
    initial_paths = set(tmp_path.glob("*/[!.]*"))
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")
    with configured(spark, {RETAINED_VERSIONS.key: "2"}):
        table.upsert(frame(COUNTS_SCHEMA, [("quiet", nth_day(1), 1)]), add_up)
        stale_writer = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "part")
        for _ in range(4):
            table.upsert(frame(COUNTS_SCHEMA, [("a", nth_day(0), 1)]), add_up)
    assert_rows(table.read(), [("a", nth_day(0), 5), ("quiet", nth_day(1), 1)])
    remaining_paths = set(tmp_path.glob("*/[!.]*"))
    assert initial_paths < remaining_paths
    assert (
        sorted(path.parent.name for path in remaining_paths - initial_paths)
        == ["commits"] * 2 + ["data"] * 3
    )
    with pytest.raises(FileExistsError):
        stale_writer.replace(frame(COUNTS_SCHEMA, []))


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first, second = (
        VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA) for _ in range(2)
    )
    first.replace(frame(COUNTS_SCHEMA, [("a", nth_day(0), 1)]))
    with pytest.raises(FileExistsError):
        second.replace(frame(COUNTS_SCHEMA, []))
    assert VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA).read().count() == 1


def test_scratch_paths_use_session_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {session.CHECKPOINT_DIR: f"{tmp_path}/"}.get)
    first, second = (session.new_scratch_path(spark, "job") for _ in range(2))
    assert first != second and Path(first).parent == tmp_path
    assert not filesystem.exists(spark, first)


@pytest.mark.parametrize(
    ("master", "warehouse", "is_shared"),
    [
        ("local[2]", "file:/w", True),
        ("yarn", "hdfs://host/w", True),
        ("yarn", "file:/w", False),
    ],
)
def test_checkpoint_dir_falls_back_to_warehouse_only_if_shared(
    spark, monkeypatch, master, warehouse, is_shared
):
    monkeypatch.setattr(spark.conf, "get", {session.WAREHOUSE_DIR: warehouse}.get)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda _: None)
    if is_shared:
        assert session.get_shared_dir(spark).startswith(f"{warehouse}/")
    else:
        with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
            session.get_shared_dir(spark)
