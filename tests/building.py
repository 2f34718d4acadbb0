"""Helpers for building small raw tables in tests."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.session import create_small_df
from tickloom.sources.catalog import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
MARKET_OPEN = datetime(2024, 7, 1, 9, 30)


def time_after_open(**offset: float) -> datetime:
    """Return a timestamp offset from market open on the first day of tick data."""
    return MARKET_OPEN + timedelta(**offset)


def nth_day(offset_days: int) -> date:
    """Return the date ``offset_days`` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=offset_days)


def make_tick(seq, ts, price, volume=100, symbol="A", received_at=None) -> tuple:
    """Build a raw tick row; ``received_at`` defaults to the event time."""
    return seq, symbol, ts, price, volume, "B", received_at or ts or MARKET_OPEN


def make_quote(quote_id, ts, bid, ask, symbol="A") -> tuple:
    """Build a raw quote row."""
    return quote_id, symbol, ts, bid, ask, 100, None


def make_daily_price(record_id, trade_date, close, symbol="A") -> tuple:
    """Build a raw daily bar with all OHLC prices set to ``close``."""
    return record_id, symbol, trade_date, close, close, close, close, 100


def frame(schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from the given schema and rows."""
    return create_small_df(SparkSession.active(), rows, schema)


def append_raw_file(directory: Path | str, table: str, rows: Sequence[tuple]) -> str:
    """Write raw table rows to a new Parquet file in a directory and return the directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, since a stream may be watching the directory.
    temp_path = Path(directory, "_draft")
    pq.write_table(frame(SCHEMAS[table], rows).toArrow(), temp_path)
    temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))
    return str(directory)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the given raw tables to ``data_dir`` and return its path."""
    for table, rows in tables.items():
        append_raw_file(table_path(str(data_dir), table), table, rows)
    return str(data_dir)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
