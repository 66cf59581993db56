"""Exact arithmetic for report metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.logic import as_column, is_true, zero_if_null

MONEY_TYPE = "decimal(19,4)"
MONEY_SUM_TYPE = "decimal(38,4)"
ROUNDED_MONEY_SUM_TYPE = "decimal(38,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum an amount to four decimal places, returning null if there are no values."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_and_round(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Round the exact quotient half away from zero, returning null if the denominator is 0.

    Spark rounds the quotient of high-precision decimals to six places, so double rounding would
    turn 0.0049996 into 0.01. Truncating at ``scale + 1`` places preserves the digit that determines
    the rounding. Operands may have up to four decimal places.
    """
    guard_scale = scale + 1
    denominator = as_column(denominator)
    quotient, remainder = _divmod(
        as_column(numerator).cast(MONEY_SUM_TYPE), denominator
    )
    digits, _ = _divmod(remainder * 10**guard_scale, denominator)
    fraction = digits.cast(f"decimal({guard_scale},0)") * F.lit(
        Decimal(1).scaleb(-guard_scale)
    )
    return quotient.cast(f"decimal({36 - scale},0)") + F.round(fraction, scale)


def divide_and_ceil(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ceiling of the exact quotient, or null if the denominator is 0."""
    denominator = as_column(denominator)
    quotient, remainder = _divmod(
        as_column(numerator).cast(MONEY_SUM_TYPE), denominator
    )
    return quotient.cast("long") + (F.signum(remainder) == F.signum(denominator)).cast(
        "long"
    )


def _divmod(numerator: Column, denominator: Column) -> tuple[Column, Column]:
    """Return the quotient truncated toward zero, and the remainder."""
    remainder = F.try_mod(numerator, denominator)
    return F.try_divide(numerator - remainder, denominator), remainder


def without_zero_digits(amount: Column | str) -> Column:
    """Remove all zero digits from the integer part of ``amount``: 30500.75 becomes 35."""
    integer_part = as_column(amount).cast("long")
    digits = F.replace(integer_part.cast("string"), F.lit("0"))
    return F.when(integer_part.isNotNull(), zero_if_null(digits.try_cast("long")))


def is_triangle(x: Column | str, y: Column | str, z: Column | str) -> Column:
    """Check whether three integer side lengths satisfy the strict triangle inequality."""
    x, y, z = (as_column(side).cast("long") for side in (x, y, z))
    return is_true(2 * F.greatest(x, y, z) < x + y + z)
