"""Numeric expressions that safely handle null, NaN, infinite and constant inputs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column


def _has_finite_magnitude(value: Column) -> Column:
    # Spark orders NaN above infinity.
    return F.abs(value.cast("double")) < math.inf


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number and false (never null) for null, NaN or infinity."""
    value = to_column(value)
    return value.isNotNull() & _has_finite_magnitude(value)


def is_positive(value: ColumnOrName) -> Column:
    """Return true for a finite number greater than zero, otherwise false."""
    value = to_column(value)
    return value.isNotNull() & ~F.isnan(value) & (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = to_column(value)
    return F.when(_has_finite_magnitude(value), value)


def clamp(value: ColumnOrName, lower: ColumnOrName, upper: ColumnOrName) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving null values and ignoring null bounds."""
    value = to_column(value)
    return F.when(value.isNotNull(), F.least(F.greatest(value, lower), upper))


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the relative change from ``base`` to ``value``, or null if ``base`` is zero."""
    return F.try_divide(value, base) - 1


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact for all 64-bit values, unlike ``floor(a / b)``."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of ``dividend / divisor`` for a non-negative dividend."""
    return int_div(dividend + (divisor - 1), divisor)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or zero if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_variation(value: ColumnOrName) -> Column:
    """Aggregate: return whether there are at least two distinct values.

    Variance is unreliable here: merging partial aggregates can leave it slightly above zero.
    """
    return F.min(value) < F.max(value)


def sample_stddev(value: ColumnOrName) -> Column:
    """Aggregate: return the sample standard deviation, or exactly zero if no values differ."""
    return F.when(has_variation(value), F.stddev_samp(value)).otherwise(0.0)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return Pearson's r for two non-null columns, or null if either is constant."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_variation(x) & has_variation(y),
        clamp(finite_or_null(r), F.lit(-1.0), F.lit(1.0)),
    )


def rescale(value: ColumnOrName, origin: ColumnOrName, scale: ColumnOrName) -> Column:
    """Return ``(value - origin) / scale``; zero if scale is zero, null if value or origin is null."""
    offset = to_column(value) - to_column(origin)
    scale = to_column(scale)
    return F.when(scale > 0, offset / scale).when(offset.isNotNull(), 0.0)
