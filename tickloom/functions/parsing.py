"""Strict string parsers. Each returns null for invalid input instead of failing the job.

Spark's built-in casts are too lenient for raw exports: they accept ``1e3``, ``NaN`` or ``7d``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.functions.numeric import finite_or_null

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _when_matches(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), value)


def parse_compact_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyyMMdd`` format."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return _when_matches(text, "(?!0000)[0-9]{8}", iso_date.try_cast("date"))


def parse_count(text: Column) -> Column:
    """Parse an unsigned integer of 1 to 15 ASCII digits."""
    return _when_matches(text, "[0-9]{1,15}", text.try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent."""
    # Reference the input only once so that an expensive expression is not evaluated twice.
    return F.regexp_extract(text, r"\A[+-]?[0-9]+\z", 0).try_cast("bigint")


def parse_plain_decimal(text: Column) -> Column:
    """Parse a finite, unsigned number of ASCII digits with an optional fractional part."""
    return _when_matches(
        text, r"[0-9]+(\.[0-9]+)?", finite_or_null(text.try_cast("double"))
    )


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return _when_matches(text, pattern, finite_or_null(text.try_cast("double")))


def _is_single_json_value(text: Column) -> Column:
    """Check whether the text, wrapped in brackets, starts with a single-element JSON array."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1


def parse_json(text: ColumnOrName) -> Column:
    """Parse exactly one well-formed JSON value with no duplicate keys into a variant.

    Spark's parsers ignore trailing content after a complete value. Only whitespace can follow a
    value in both a single-element array and an object, so the text is validated inside both.
    """
    text = to_column(text)
    is_valid_member = F.json_object_keys(
        F.concat(F.lit('{"body":'), text, F.lit("}"))
    ).isNotNull()
    return F.when(_is_single_json_value(text) & is_valid_member, F.try_parse_json(text))


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one well-formed JSON object into a struct defined by ``fields_ddl``.

    ``from_json`` returns partial results for truncated documents and ignores trailing content.
    The text is therefore wrapped in an envelope whose final sentinel field is read only if parsing
    succeeds. A separate array-length check rejects text that would add members to the envelope.
    """
    envelope = F.from_json(
        F.concat(F.lit('[{"body":'), text, F.lit(',"whole":true}]')),
        f"array<struct<body: struct<{fields_ddl}>, whole: boolean>>",
        STRICT_JSON,
    )
    body = F.get(F.filter(envelope, lambda entry: entry["whole"]), 0)["body"]
    return F.when(_is_single_json_value(text), body)
