"""Numeric parsing and formatting. Malformed input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    overlay,
    rtrim,
    when,
)

# Accepted formats: ASCII digits with optional sign, decimal point, exponent and surrounding
# spaces or tabs.
_DECIMAL = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)
_INTEGER = r"\A[ \t]*+[+-]?[0-9]++[ \t]*+\z"
# Fast path for the common format, which cannot overflow and needs no finite check after the cast.
_SHORT_DECIMAL = r"\A-?[0-9]{1,20}+\.[0-9]++\z"


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def read_number(text: Column, default: float | None = None) -> Column:
    """Parse ``text`` as a finite double, returning ``default`` if it is invalid."""
    value = text.try_cast("double")
    number = when(text.rlike(_SHORT_DECIMAL), value).when(
        text.rlike(_DECIMAL), finite(value)
    )
    return number if default is None else coalesce(number, lit(default))


def read_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ``text`` as an integer; return null on a decimal point, an exponent or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def write_number(value: Column) -> Column:
    """Format a double so it round-trips exactly, avoiding scientific notation for epoch times."""
    digits = value.try_cast("decimal(27, 9)").cast("string")
    trimmed = rtrim(rtrim(digits, lit("0")), lit("."))
    return when(F.abs(value).between(1e8, 1e15), trimmed).otherwise(
        value.cast("string")
    )


def format_number_padded(value: Column) -> Column:
    """Format a double like :func:`write_number`, but with eight decimal places for epoch times.

    Eight places are enough to round-trip exactly, and formatting integers is much faster than
    formatting doubles.
    """
    # Scale by 10^8 to an integer, then insert the decimal point into its digit string.
    integer_part = value.cast("bigint")
    digits = (
        integer_part * 10**8 + ((value - integer_part) * 1e8 + 0.5).cast("bigint")
    ).cast("string")
    return (
        when(value.between(1e9, 1e10 - 1), overlay(digits, lit("."), 11, 0))
        .when(value.between(1e8, 1e9 - 1), overlay(digits, lit("."), 10, 0))
        .otherwise(write_number(value))
    )


def null_if_zero(name: str) -> Column:
    """Replace 0, the sentinel for an unparseable depth or magnitude, with null."""
    return when(col(name) != 0, col(name))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Exact even for ids beyond double precision."""
    return call_function("div", dividend, lit(divisor))
