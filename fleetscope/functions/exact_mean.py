"""Exact means, rounded half up, that do not depend on how rows were split.

A floating-point mean depends on the order of addition, so two partitionings
of the same rows can round differently at a tie. Instead every value is taken
as its shortest decimal form (Spark casts a double to decimal through that
form), summed as a decimal, and the quotient is rounded with integer
arithmetic. The sums are additive, so they can be kept as state and merged
across micro-batches, days or buckets and still give the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept from each value. A double has at most 17 significant
# digits, so every value of 1 or more is kept whole; smaller ones are rounded
# at 1e-16, far below anything a rounded mean can show except at an exact tie.
VALUE_SCALE = 16
# A value below 1e14 in magnitude with its decimals fits in 30 digits.
VALUE_TYPE = f"decimal(30,{VALUE_SCALE})"
# Sums of many values, and sums of sums, have 22 digits before the point.
SUM_TYPE = f"decimal(38,{VALUE_SCALE})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(value: Column | str) -> Column:
    """The value as a decimal of its shortest decimal form (null stays null)."""
    return _col(value).cast(VALUE_TYPE)


def exact_sum(value: Column | str) -> Column:
    """Aggregate: exact decimal sum of the non-null values (null if none)."""
    return F.sum(exact(value)).cast(SUM_TYPE)


def merge_sum(partial: Column | str) -> Column:
    """Aggregate: combine partial exact sums."""
    return F.sum(_col(partial)).cast(SUM_TYPE)


def mean_half_up(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Exact ``total / count`` rounded half away from zero to ``places``, as a double.

    Null when ``count`` is 0 or null. The rounding is done on integers:
    ``floor((2|S| * 10^p + n) / 2n)`` with the sign restored, so a tie always
    rounds away from zero and no intermediate rounding can move it.
    """
    s = _col(total).cast(SUM_TYPE)
    n = _col(count).cast("bigint")
    scale = 10**places
    # Only the whole part of 2|S| * 10^p matters. Whole and fraction are scaled
    # apart, since their product in one piece would exceed 38 digits and round.
    size = F.abs(s)
    fraction = size % F.lit(1).cast("decimal(1,0)")
    doubled = F.floor(size) * F.lit(2 * scale) + F.floor(fraction * F.lit(2 * scale))
    numerator = doubled.cast("decimal(36,0)") + n.cast("decimal(20,0)")
    denominator = (n * F.lit(2)).cast("decimal(20,0)")
    # (a - a mod b) / b is an exact integer, so the decimal division cannot round.
    quotient = (numerator - numerator % denominator) / denominator
    rounded = F.signum(s) * quotient.cast("double") / F.lit(float(scale))
    return F.when(n > 0, rounded + F.lit(0.0))
