"""Numeric parsing, binning and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, then digits with at most one decimal point. A cast alone also accepts "+4.8" and "1e2".
PLAIN_DECIMAL = r"\A-?(?:\d+(?:\.\d*)?|\.\d+)\z"


def parse_decimal(text: Column, data_type: str = "decimal(18,8)") -> Column:
    """Parse plain decimal notation, returning null for other formats or on overflow."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(data_type))


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, so that aggregates skip them."""
    return F.when(is_finite(value), value)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round down to a multiple of ``step``, preserving the type: ``floor`` would clamp very large doubles."""
    remainder = value % step
    return value - remainder - F.when(remainder < 0, step).otherwise(0)


def quotient_to_hundredths(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integers, rounding half up to two decimal places; null on division by zero.

    Uses integer arithmetic, because floating-point error can round ties the wrong way.
    """
    dividend = numerator.cast("decimal(34,0)")
    divisor = denominator.cast("decimal(34,0)")
    hundredths = F.call_function(
        "div", dividend * 200 + divisor, F.when(divisor != 0, divisor * 2)
    )
    return hundredths / 100
