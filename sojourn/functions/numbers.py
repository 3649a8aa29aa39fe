"""Floating-point expressions that do not raise arithmetic errors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

from sojourn.functions.columns import ColumnOrName, as_column

STABLE_DECIMALS = 10


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a double is neither NaN nor infinite; Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def stable_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute a mean, rounded to remove floating-point noise caused by summation order.

    Use it before bucketing a mean or comparing it to a threshold, so results are deterministic.
    """
    return F.round(try_divide(total, count), STABLE_DECIMALS)


def narrow_decimal(value: ColumnOrName, precision: int = 3, scale: int = 2) -> Column:
    """Cast a double to a decimal, rounding half away from zero; return null on overflow."""
    return as_column(value).try_cast(f"decimal({precision},{scale})")


def floor_to(value: ColumnOrName, step: float) -> Column:
    """Round ``value`` down to a multiple of ``step``.

    The result stays a double. ``floor`` is avoided because it would clamp to a 64-bit integer.
    """
    value = as_column(value)
    nearest = rint(value / step) * step
    return nearest - when(nearest > value, step).otherwise(0.0)
