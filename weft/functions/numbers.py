"""Decimal number validation and the rounding used in printed statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weft.functions.text import trim_controls

# A plain decimal number: optional sign, digits with an optional fraction, a
# fraction alone, or digits and a trailing dot, then an optional exponent.
# NaN, infinities, hex and digit grouping are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def number_text(line: Column) -> Column:
    """The line with surrounding control characters and spaces removed."""
    return trim_controls(line)


def is_decimal(line: Column) -> Column:
    """True when the trimmed line is a valid decimal number."""
    return F.coalesce(number_text(line).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_value(line: Column) -> Column:
    """Nearest double to the decimal text (null when the line is not valid)."""
    return F.when(is_decimal(line), number_text(line).try_cast("double"))


def round_half_even(x: Column, decimals: int) -> Column:
    """Round the exact binary value of ``x`` half-even, as ``java.text.DecimalFormat``
    prints it (2.675 is stored below 2.675, so it gives 2.67)."""
    pattern = "#." + "#" * decimals if decimals > 0 else "#"
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(~finite, x)
        .otherwise(F.call_function("format_number", x, F.lit(pattern)).cast("double"))
    )
