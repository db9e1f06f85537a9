"""Helpers for parsing, summing, rounding and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Unlike a CASE, this lets Spark evaluate the value only once.
    return F.nanvl(value + value * 0, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a decimal string that may contain thousands separators.

    Returns null for placeholders such as ``--`` and for invalid text that a plain cast would
    accept, such as ``nan`` or ``3d``. Values too large for a double overflow to infinity.
    """
    digits = F.replace(text, F.lit(","))
    return F.when(digits.rlike(_DECIMAL_PATTERN), digits).cast("double")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 instead of null when all of them are null."""
    return null_to_zero(F.sum(value))


def whole(value: Column, integer_type: str = "int") -> Column:
    """Round to the nearest integer, with ties away from zero. Returns null on overflow."""
    return F.round(value).try_cast(integer_type)


def snap_to_zero(value: Column, tolerance: float = 1e-12) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point error."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def format_display_number(value: Column, decimals: int) -> Column:
    """Format with fixed decimal places using half-even rounding, or return ``N/A`` for null.

    The value is first rounded to six decimal places, so that Spark's summation order when
    computing a mean cannot change how a tie is rounded.
    """
    rounded_text = F.bround(value.try_cast("decimal(37, 6)"), decimals).cast("string")
    overflow_fallback = F.format_string(f"%.{decimals}f", value)
    return F.when(value.isNull(), "N/A").otherwise(
        F.coalesce(rounded_text, overflow_fallback)
    )
