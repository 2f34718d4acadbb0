"""Validation, deduplication and schema normalisation for tick data."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import to_micros
from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.functions.numeric import is_positive
from tickloom.functions.parsing import parse_integer, parse_json_object

TICK_SCHEMA = {
    "symbol": "string",
    "ts": "timestamp_ntz",
    "seq": "bigint",
    "price": "double",
    "volume": "bigint",
}
NO_KEY = "no_key"
BAD_PRICE = "bad_price"


def _has_key() -> Column:
    return F.isnotnull("symbol") & F.isnotnull("ts")


def tick_order() -> Column:
    """Return a struct that orders a symbol's trades by timestamp, then sequence number."""
    return F.struct("ts", "seq")


def tick_sort_key() -> Column:
    """Encode :func:`tick_order` as one number, which avoids the sort aggregate a struct needs."""
    return to_micros("ts").cast("decimal(18,0)") * Decimal(2**64) + F.col("seq")


def trade_value() -> Column:
    """Return a trade's notional value, or null if its volume is missing."""
    return F.col("price") * F.col("volume")


def rejection_reason() -> Column:
    """Return why a raw tick is rejected (``no_key`` or ``bad_price``), or null if it is valid."""
    return F.when(~_has_key(), NO_KEY).when(~is_positive("price"), BAD_PRICE)


def valid_ticks(raw: DataFrame) -> DataFrame:
    """Filter to ticks with a symbol, a timestamp and a finite positive price, keeping duplicates."""
    return raw.filter(_has_key() & is_positive("price"))


def deduplicate_ticks(raw: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate valid ticks, selecting only ``seq`` and ``columns`` before the shuffle.

    A replayed tick matches the original in every column, so ``distinct`` is equivalent to
    deduplicating on ``seq``. It also lets Spark use a hash aggregate unaffected by symbol skew.
    """
    return valid_ticks(raw).select("seq", *columns).distinct()


def clean_ticks(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate valid ticks, keeping ``seq``, ``symbol``, ``ts``, ``price`` and ``extra_cols``."""
    return deduplicate_ticks(raw, "symbol", "ts", "price", *extra_cols)


def valid_quotes(raw: DataFrame) -> DataFrame:
    """Filter to quotes with a symbol, a timestamp and finite prices where ``0 < bid <= ask``."""
    has_valid_prices = (
        is_positive("bid") & is_positive("ask") & (F.col("bid") <= F.col("ask"))
    )
    return raw.filter(_has_key() & has_valid_prices)


@dataclass(frozen=True)
class JsonField:
    """A reference to the top-level ``key`` of the JSON object in ``column``."""

    column: str
    key: str

    def read(self, data_type: str) -> Column:
        """Extract the quoted or unquoted value as ``data_type``.

        Returns null if the key is missing, the cast fails or the JSON is malformed.
        """
        escaped_key = self.key.replace("`", "``")
        text = parse_json_object(F.col(self.column), f"`{escaped_key}`: string")[
            self.key
        ]
        return (
            parse_integer(text) if data_type == "bigint" else text.try_cast(data_type)
        )


def normalize_ticks(
    df: DataFrame, mapping: Mapping[str, ColumnOrName | JsonField]
) -> DataFrame:
    """Convert a DataFrame with a different schema to ``TICK_SCHEMA``.

    ``mapping`` gives the source of each tick column. Values that fail to cast become null, then
    invalid ticks and rows with a null ``seq`` are dropped. Duplicates are kept.
    """
    if set(mapping) != set(TICK_SCHEMA):
        raise ValueError(f"the mapping needs exactly the keys {list(TICK_SCHEMA)}")

    def cast_column(name: str) -> Column:
        source = mapping[name]
        data_type = TICK_SCHEMA[name]
        if isinstance(source, JsonField):
            return source.read(data_type).alias(name)
        return to_column(source).try_cast(data_type).alias(name)

    return valid_ticks(df.select(*map(cast_column, TICK_SCHEMA))).filter(
        F.isnotnull("seq")
    )
