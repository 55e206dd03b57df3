"""Lenient numeric parsing and safe division."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapelake.functions.text import matches_fully

# A plain cast would also accept `nan`, `inf`, `1f` and hexadecimal numbers.
_DECIMAL_NUMBER = r"\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+"
_LONG_LIMIT = float(2**63)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite.

    An exponent and surrounding whitespace are allowed.
    """
    return F.when(
        matches_fully(text, _DECIMAL_NUMBER), finite_or_null(text.try_cast("double"))
    )


def whole_part(number: Column) -> Column:
    """Truncate a number toward zero, returning null if it overflows a bigint."""
    return F.when(number < _LONG_LIMIT, number.try_cast("bigint"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def return_pct(value: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or 0."""
    return F.try_divide(value - previous, previous) * 100


def growth_pct(value: Column, base: Column) -> Column:
    """Return the percentage growth, `(value / base - 1) * 100`, or null if `base` is 0."""
    return (F.try_divide(value, base) - 1) * 100
