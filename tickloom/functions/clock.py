"""Timestamp arithmetic in market-local time (``timestamp_ntz``).

Casts and ``date_trunc`` use the session time zone and shift timestamps around its daylight
saving transitions. These helpers are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.functions.numeric import int_div

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // timedelta(microseconds=1)


def format_interval(span: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{micros(span)} microseconds"


def interval(span: timedelta) -> Column:
    """Convert a duration to a constant interval column that can be added to a timestamp."""
    return F.expr(MICROSECOND) * micros(span)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return int_div(
        to_column(timestamp).cast("timestamp_ntz") - F.expr(EPOCH), F.expr(MICROSECOND)
    )


def from_micros(epoch_micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return F.expr(EPOCH) + F.expr(MICROSECOND) * to_column(epoch_micros)


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its interval of length ``step``."""
    epoch_micros = to_micros(timestamp)
    return from_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros(step))))


def to_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC, since watermarks require a time-zone-aware type."""
    return F.timestamp_micros(to_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of :func:`to_instant`."""
    return from_micros(F.unix_micros(instant))
