"""Parse stored JSON responses from a price service, each with field names and rows of values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import (
    parse_compact_date,
    parse_integer,
    parse_json_object,
    parse_number,
)

# Read values as strings because the service quotes numbers inconsistently.
PAYLOAD_SCHEMA = (
    "code: double, data: struct<fields: array<string>, items: array<array<string>>>"
)
SUCCESS_CODE = 0
ITEM_FIELDS = ("symbol", "trade_date", "close", "volume")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``payload`` into ``fields``, ``items`` and ``problem`` columns.

    ``problem`` is ``malformed``, ``error_code`` or ``no_data``, or null for a valid response.
    """
    body = F.col("body")
    fields = body["data"]["fields"]
    items = body["data"]["items"]
    error_reason = (
        F.when(body.isNull(), "malformed")
        .when(~body["code"].eqNullSafe(SUCCESS_CODE), "error_code")
        .when(fields.isNull() | items.isNull(), "no_data")
    )
    return responses.withColumn(
        "body", parse_json_object(F.col("payload"), PAYLOAD_SCHEMA)
    ).select(
        "response_id",
        "fetched_at",
        fields.alias("fields"),
        items.alias("items"),
        error_reason.alias("problem"),
    )


def flatten_items(parsed: DataFrame) -> DataFrame:
    """Explode valid responses into one typed row per item, with its ``position`` in the response.

    Items without a symbol or a valid date are dropped; other invalid values become null.
    """

    def get_field(name: str) -> Column:
        return F.get("item", F.col(f"{name}_at"))

    with_field_indices = parsed.filter(F.col("problem").isNull()).withColumns(
        {
            f"{name}_at": (F.array_position("fields", name) - 1).cast("int")
            for name in ITEM_FIELDS
        }
    )
    items = with_field_indices.select(
        "*", F.posexplode("items").alias("position", "item")
    ).select(
        get_field("symbol").alias("symbol"),
        parse_compact_date(get_field("trade_date")).alias("trade_date"),
        parse_number(get_field("close")).alias("close"),
        parse_integer(get_field("volume")).alias("volume"),
        "response_id",
        "fetched_at",
        "position",
    )
    return items.filter((F.col("symbol") != "") & F.col("trade_date").isNotNull())
