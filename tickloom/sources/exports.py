"""Parse and validate lines from downloaded CSV price exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import (
    parse_compact_date,
    parse_count,
    parse_plain_decimal,
)

# Field names and types, in file order. Fields are never quoted.
RECORD_SCHEMA = {
    "symbol": "string",
    "trade_date": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
}
HEADER_PREFIX = "symbol,"
VALID = "ok"
SKIPPED = "skipped"

_PARSERS = {
    "string": F.upper,
    "date": parse_compact_date,
    "double": parse_plain_decimal,
    "bigint": parse_count,
}


def _classify_line(text: Column, n_fields: Column) -> Column:
    prices = [F.coalesce(name, F.lit(0.0)) for name in ("open", "high", "low", "close")]
    low, high = F.col("low"), F.col("high")
    return (
        F.when(
            text.isNull() | (F.trim(text) == "") | text.startswith(HEADER_PREFIX),
            SKIPPED,
        )
        .when(n_fields != len(RECORD_SCHEMA), "fields")
        .when(F.col("symbol") == "", "symbol")
        .when(F.col("trade_date").isNull(), "date")
        .when(F.least(*prices) <= 0, "price")
        .when(
            ~F.col("open").between(low, high) | ~F.col("close").between(low, high),
            "range",
        )
        .when(F.col("volume").isNull(), "volume")
        .otherwise(VALID)
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_text`` into the ``RECORD_SCHEMA`` columns and add a validation ``verdict``.

    The verdict is ``skipped`` for blank lines and headers, ``ok`` for a valid record, or the first
    failed check: ``fields``, ``symbol``, ``date``, ``price``, ``range`` or ``volume``. The parsed
    columns are null unless the verdict is ``ok``.
    """
    text = F.col("raw_text")
    parsed = lines.withColumn("_fields", F.split(text, ",")).withColumns(
        {
            name: _PARSERS[field_type](F.trim(F.get("_fields", position)))
            for position, (name, field_type) in enumerate(RECORD_SCHEMA.items())
        }
    )
    return parsed.withColumn("verdict", _classify_line(text, F.size("_fields"))).select(
        *lines.columns,
        "verdict",
        *[
            F.when(F.col("verdict") == VALID, F.col(name)).alias(name)
            for name in RECORD_SCHEMA
        ],
    )


def is_valid() -> Column:
    """Return a predicate matching parsed lines that contain a valid record."""
    return F.col("verdict") == VALID


def is_invalid() -> Column:
    """Return a predicate matching lines that failed validation, excluding skipped lines."""
    return ~F.col("verdict").isin(VALID, SKIPPED)
