"""Percentages, uplifts and exactly rounded quotients.

A mean such as 12.35 has no exact floating-point representation, so rounding the double can fall on
either side of the tie. The rounding functions therefore use the integer numerator and denominator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def uplift_percent(value: Column, base: Column) -> Column:
    """Return the percentage change from `base` to `value`, or null unless `base` is positive."""
    return F.when(base > 0, (F.try_divide(value, base) - 1) * 100)


def round_half_away(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """Divide two integers, rounding ties away from zero."""
    return _rounded_quotient(numerator, denominator, digits, ties_to_even=False)


def round_half_even(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """Divide two integers, rounding ties to the even digit (banker's rounding)."""
    return _rounded_quotient(numerator, denominator, digits, ties_to_even=True)


def _rounded_quotient(
    numerator: Column, denominator: Column, digits: int, ties_to_even: bool
) -> Column:
    """Return the quotient rounded to `digits` places, or null unless `denominator` is positive."""
    divisor = F.when(denominator > 0, denominator)
    scaled = F.abs(numerator) * 10**digits
    quotient = F.call_function("div", scaled, divisor)
    twice_remainder = scaled % divisor * 2
    # Twice the remainder is an integer, so adding 1 only changes the result for an exact tie.
    tie_breaker = quotient % 2 if ties_to_even else F.lit(1)
    magnitude = quotient + (twice_remainder + tie_breaker > divisor).cast("long")
    return magnitude * F.signum(numerator).cast("long") / 10**digits
