"""Helpers for arguments that may be a column or its name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def double_literal(value: float | None) -> Column:
    """Return a literal of type double, even when the value is null."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))
