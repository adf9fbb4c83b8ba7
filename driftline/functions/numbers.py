"""Strict number parsing, and 64-bit arithmetic that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Enough precision to sum 10^19 64-bit integers.
WIDE_INTEGER = "decimal(38,0)"

# Spark's casts also accept whitespace, 'inf' and more, so input is validated against these patterns.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_HEX_FLOAT_PATTERN = (
    r"0[xX](?:[0-9a-fA-F]++\.?+[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][+-]?[0-9]++"
)
_WHITESPACE_PATTERN = r"[\x00-\x20]*+"
_FLOAT_PATTERN = rf"\A{_WHITESPACE_PATTERN}[+-]?(?:(?:{_DECIMAL_PATTERN}|{_HEX_FLOAT_PATTERN})[fFdD]?|NaN|Infinity){_WHITESPACE_PATTERN}\z"


def parse_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, or null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column, *, strict: bool = False) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer.

    Invalid input returns null, or fails the job if `strict` is set.
    """
    parsed = F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))
    if not strict:
        return parsed
    return F.coalesce(
        parsed, F.raise_error(F.format_string("not a 32-bit integer: '%s'", text))
    )


def parse_float(text: Column) -> Column:
    """Parse a Java floating-point literal as a 32-bit float, or null if invalid. Allows surrounding whitespace."""
    return F.when(text.rlike(_FLOAT_PATTERN), text.try_cast("float"))


def wrapping_add(left: Column, right: Column) -> Column:
    """Add two 64-bit integers with two's-complement wraparound on overflow."""
    # A sum overflows only if both signs are equal; flipping both sign bits then shifts it by 2^64.
    wrapped = F.try_add(left.bitwiseXOR(LONG_MIN), right.bitwiseXOR(LONG_MIN))
    return F.coalesce(F.try_add(left, right), wrapped)


def saturating_add(value: Column, amount: int) -> Column:
    """Return `value + amount`, clamped to `LONG_MAX`. `amount` must be non-negative."""
    return F.when(value > LONG_MAX - amount, LONG_MAX).otherwise(
        F.try_add(value, F.lit(amount))
    )


def saturating_subtract(left: Column, right: Column) -> Column:
    """Return `left - right`, clamped to the signed 64-bit range."""
    limit = F.when(left > right, LONG_MAX).when(left < right, LONG_MIN)
    return F.coalesce(F.try_subtract(left, right), limit)


def wide_sum(value: Column) -> Column:
    """Sum an integer column as a decimal to avoid overflow. Use `try_cast_long` to convert back to 64 bits."""
    return F.sum(value.cast(WIDE_INTEGER))


def array_sum(values: Column) -> Column:
    """Return the exact sum of an integer array, falling back to decimal arithmetic only on 64-bit overflow."""
    long_sum = F.aggregate(
        values, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x)
    )
    decimal_sum = F.aggregate(
        values, F.lit(0).cast(WIDE_INTEGER), lambda acc, x: acc + x
    )
    return F.coalesce(long_sum, decimal_sum)


def try_cast_long(value: Column) -> Column:
    """Cast a wide integer to 64 bits, returning null on overflow."""
    return value.try_cast("bigint")


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step`, returning null on 64-bit overflow."""
    return F.try_subtract(value, F.pmod(value, step))
