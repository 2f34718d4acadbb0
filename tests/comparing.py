"""Helpers for order-insensitive result comparison with floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickloom.sources.catalog import SCHEMAS, table_path

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the raw tables in ``data_dir`` and return column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(table_path(data_dir, table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return a == b


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame has exactly the expected rows, in any order."""
    double_mask = ["double" in data_type for _, data_type in actual.dtypes]

    def sort_key(row: tuple):
        exact_keys = [
            repr(value) for value, is_double in zip(row, double_mask) if not is_double
        ]
        doubles = [value for value, is_double in zip(row, double_mask) if is_double]
        return exact_keys, [
            f"{x + 0.0:.6e}" if isinstance(x, (int, float)) else "" for x in doubles
        ]

    actual_rows = sorted(map(_normalize_value, actual.collect()), key=sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=sort_key)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _values_equal(a, b)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ: {mismatches[:2]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match a reference query on the same tables."""
    columns, rows = run_sql(sql, data_dir)
    assert rows, "the tables give the query nothing to do"
    assert actual.columns == columns
    assert_rows(actual, rows)
