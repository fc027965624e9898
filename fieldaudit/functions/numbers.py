"""Numeric column expressions for digit extraction, orders of magnitude and sums.

Digits are extracted from the original numeric string. Casting to double would turn 0.29 into
0.28999... and lose the trailing digits of long numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_digit(numeral: Column) -> Column:
    """Return the leading digit of the integer part, ignoring sign; 0 for values between -1 and 1."""
    return F.rpad(_integer_part_digits(numeral), 1, "0").cast("int")


def units_digit(numeral: Column) -> Column:
    """Return the last digit of the integer part, ignoring sign."""
    return F.substring(F.substring_index(numeral, ".", 1), -1, 1).cast("int")


def last_digit(numeral: Column) -> Column:
    """Return the units digit for values of at least 1, otherwise null."""
    is_at_least_one = ~numeral.startswith("-") & (_integer_part_digits(numeral) != "")
    return F.when(is_at_least_one, units_digit(numeral))


def first_two_decimals(numeral: Column) -> Column:
    """Return the first two fractional digits as an integer from 0 to 99, without rounding."""
    return F.rpad(F.split_part(numeral, F.lit("."), F.lit(2)), 2, "0").cast("int")


def magnitude(number: Column) -> Column:
    """Return the order of magnitude of the absolute value: 3 for 1000, -4 for 0.0005 and 0 for 0."""
    return F.when(number == 0, 0).otherwise(F.floor(F.log10(F.abs(number)))).cast("int")


def shift_to_positive(number: Column, minimum: Column) -> Column:
    """Shift values so that a non-positive minimum becomes exactly 1."""
    return F.when(minimum <= 0, number + F.abs(minimum) + 1).otherwise(number)


def min_max_normalise(number: Column, low: Column, high: Column) -> Column:
    """Scale values so that ``low`` maps to 0 and ``high`` to 1. If the bounds are equal, both map to 0."""
    return (number - low) / F.when(high > low, high - low).otherwise(1.0)


def ceil_percent_of(count: Column, percent: Column | int) -> Column:
    """Return an integer percentage of a count, rounded up using integer arithmetic."""
    return F.call_function("div", count * percent + 99, F.lit(100))


def deterministic_sum(number: Column, decimals: int = 18) -> Column:
    """Sum values as fixed-point decimals so the aggregate doesn't depend on row order."""
    return F.sum(number.cast(f"decimal(38, {decimals})"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, even for decimal inputs. Returns null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def bitset_index_and_mask(number: Column) -> tuple[Column, Column]:
    """Return the 64-bit word index and single-bit mask that locate an integer in a bitset."""
    bit_offset = number.bitwiseAND(63).cast("int")
    return F.shiftright(number, 6), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_offset
    )


def _integer_part_digits(numeral: Column) -> Column:
    return F.btrim(F.substring_index(numeral, ".", 1), F.lit("-0"))
