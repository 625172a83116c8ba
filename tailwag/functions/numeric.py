"""Exact arithmetic helpers: half-up rounding of exact values, exact means and shares.

Money and surge are decimals.  Sums stay decimal, means are a decimal sum
divided by a count, and rounding happens half-up on that exact value before
the final cast to double.  ``+ 0.0`` turns a negative zero into zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_DECIMAL = "decimal(20,0)"
MEAN_COUNT_DECIMAL = "decimal(15,0)"
INT_DECIMAL = "decimal(10,0)"


def to_double(c: Column) -> Column:
    return c.cast("double") + F.lit(0.0)


def half_up(c: Column, places: int) -> Column:
    """Round an exact (decimal or integer) value half-up and return a double."""
    return to_double(F.round(c, places))


def exact_mean(c: Column) -> Column:
    """Mean of a decimal column as a decimal with at least 15 places; null when no values.

    Integer columns should be cast to ``INT_DECIMAL`` first.  The count is a
    decimal(15,0) so that Spark's decimal division keeps enough places for
    the later half-up rounding to act on the exact value.
    """
    return F.try_divide(F.sum(c), F.count(c).cast(MEAN_COUNT_DECIMAL))


def exact_ratio(num: Column, den: Column, scale: int = 1) -> Column:
    """``num / den * scale`` as an exact decimal; null when ``den`` is 0 or null."""
    n = num.cast(COUNT_DECIMAL) if scale == 1 else num.cast(COUNT_DECIMAL) * F.lit(scale).cast("decimal(5,0)")
    return F.try_divide(n, den.cast(COUNT_DECIMAL))


def pct(num: Column, den: Column, places: int = 1) -> Column:
    """Percentage ``num / den * 100`` rounded half-up on the exact value."""
    return half_up(exact_ratio(num, den, 100), places)


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation as an aggregate; null (never an error) for a constant side."""
    a = a.cast("double")
    b = b.cast("double")
    both = a.isNotNull() & b.isNotNull()
    a = F.when(both, a)
    b = F.when(both, b)
    den = F.stddev_samp(a) * F.stddev_samp(b)
    return F.try_divide(F.covar_samp(a, b), F.when(den > 0, den))
