"""Exact sums and half-up rounding of means and ratios.

Reports round means half up to a fixed number of places. A mean computed in
floating point can land a hair below a tie (10.075 as 10.07499...), so means
are taken from an exact decimal sum and a row count, and rounded with exact
integer division: ``round_half_up(S / n, p) = floor((2 * 10^p * |S| + n) / (2 n)) / 10^p``
with the sign of ``S`` (ties round away from zero). The sum and the count are
plain partial aggregates, so they merge map-side and live in streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type each measured value is summed in: six places, and wide enough
# that a sum over any realistic number of delivery times cannot overflow.
SUM_TYPE = "decimal(28,6)"
# Values from here on have no exact sum; groups that hold one get a plain average.
EXACT_BELOW = 1e12
# Type of ``mean_parts``, for tables that hold it.
MEAN_PARTS = "struct<exact: decimal(38,6), rough: double, largest: double, n: bigint>"
# A power of two, so scaling is exact; sums of scaled values never overflow.
_SCALED = 2.0**-200


def exact_sum(c: Column) -> Column:
    """Aggregate: exact decimal sum of a numeric column (nulls skipped)."""
    return F.sum(c.try_cast(SUM_TYPE))


def half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up (ties away from zero), as a double.

    ``numerator`` may be an exact decimal or an integer; ``denominator`` must be
    a non-negative integer count. Null when either side is null or the count is 0.
    """
    scale = 10**places
    num = numerator.cast("decimal(38,6)")
    den = denominator.cast("decimal(38,0)")
    doubled = (F.abs(num) * F.lit(2 * scale) + den).cast("decimal(38,6)")
    # "div" is Spark's exact integral division; on decimals it returns a long.
    steps = F.call_function("div", doubled, den * F.lit(2))
    signed = F.when(num < 0, -steps).otherwise(steps)
    return F.when(den > 0, signed / F.lit(float(scale)))


def half_up_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean from an exact sum and a count, rounded half up; null for no values."""
    return half_up_ratio(total, count, places)


def exact_mean(c: Column) -> Column:
    """Aggregate: the mean without rounding errors, as a double."""
    return F.when(F.max(F.abs(c)) < EXACT_BELOW, F.avg(c.try_cast(SUM_TYPE)).cast("double")).otherwise(F.avg(c))


def _parts(exact: Column, rough: Column, largest: Column, n: Column) -> Column:
    return F.struct(exact.alias("exact"), rough.alias("rough"), largest.alias("largest"), n.alias("n"))


def mean_parts(c: Column) -> Column:
    """Aggregate: what the mean of all finite values is taken from, see ``mean_of_parts``.

    An exact sum, a plain one for groups with very large values, the largest
    value and the count: all of them merge, map-side and in streaming state.
    """
    exact = exact_sum(F.when(F.abs(c) < EXACT_BELOW, c))
    return _parts(exact, F.sum(c * F.lit(_SCALED)), F.max(F.abs(c)).cast("double"), F.count(c))


def merged_parts(parts: Column) -> Column:
    """Aggregate: the parts of several groups as those of one."""
    return _parts(F.sum(parts["exact"]), F.sum(parts["rough"]), F.max(parts["largest"]), F.sum(parts["n"]))


def mean_of_parts(parts: Column, places: int = 2) -> Column:
    """The mean of the values that went into ``parts``, rounded half up; null for no values."""
    plain = F.round(F.try_divide(parts["rough"], parts["n"]) / F.lit(_SCALED), places)
    return F.when(parts["largest"] < EXACT_BELOW, half_up_mean(parts["exact"], parts["n"], places)).otherwise(plain)


def rounded_mean(c: Column, places: int = 2) -> Column:
    """Aggregate: the mean of all values, rounded half up; null for no values."""
    return mean_of_parts(mean_parts(c), places)


def half_up_round(c: Column, places: int = 2) -> Column:
    """Round a double or decimal half up to ``places``, returning a double."""
    return F.round(c, places).cast("double")
