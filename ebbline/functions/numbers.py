"""Numeric parsing of dirty strings, with identical results whether ANSI mode is on or off.

Spark's casts accept values that are invalid in a billing export ("NaN", "1d", tabs, non-ASCII
digits), so strings are validated against a regex before casting.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    regexp_extract,
    rint,
    rtrim,
    translate,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"

# Spaces, signs, the decimal point and digits all sort before the colon, so a single comparison
# short-circuits the regex for ordinary words.
_AFTER_DIGITS = ":"


def is_number(text: Column) -> Column:
    """Check for a number with an optional sign, decimal point, exponent and surrounding spaces."""
    return (text < _AFTER_DIGITS) & text.rlike(_NUMBER)


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid."""
    return when(is_number(text), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ``text`` as an integer, returning null if it is invalid, space-padded or overflows."""
    return when((text < _AFTER_DIGITS) & text.rlike(_INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse ``text`` as a decimal rounded half up, returning null if it is invalid or overflows.

    Scientific notation is range-checked as a double first: rescaling "1e-999999999" exactly would
    stall or fail the task, even with ``try_cast``.
    """
    magnitude = F.abs(text.try_cast("double"))
    castable = (
        when(~is_number(text), None)
        .when(~text.contains("e") & ~text.contains("E"), text)
        .when(magnitude < 10.0 ** -(data_type.scale + 1), "0")
        .when(magnitude <= 10.0 ** (data_type.precision - data_type.scale), text)
    )
    return castable.try_cast(data_type)


def decimal_places(number_text: Column) -> Column:
    """Return the minimum scale needed to represent the number exactly, ignoring trailing zeros."""
    mantissa = regexp_extract(number_text, r"[0-9.]+", 0)
    exponent = regexp_extract(number_text, r"[eE]([+-]?[0-9]+)", 1).try_cast("double")
    digits = translate(mantissa, ".", "")
    significant = rtrim(digits, lit("0"))
    mantissa_scale = length(regexp_extract(mantissa, r"\.([0-9]*)", 1))
    trailing_zeros = length(digits) - length(significant)
    min_scale = mantissa_scale - trailing_zeros - coalesce(exponent, lit(0))
    return when(significant == "", 0).otherwise(greatest(min_scale, lit(0)))


def is_finite(number: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return when(is_finite(number), number.cast("double"))


def band(number: Column, width: int) -> Column:
    """Round down to a multiple of ``width``, as a double. Returns null for non-finite input.

    Floating-point division can round up across a bin boundary, so the result is checked against
    the input value.
    """
    value = finite_or_null(number)
    nearest = rint(value / width) * width
    return nearest - when(nearest > value, width).otherwise(0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def exact_product(*counts: Column) -> Column:
    """Multiply counts as decimals, which stay exact where a long would overflow."""
    return reduce(operator.mul, (count.cast("decimal(18,0)") for count in counts))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
