"""Exact money arithmetic.

Amounts arrive as doubles holding two decimals.  Sums are taken over
``decimal(18,2)`` so they do not depend on the order of addition, and
rounding to two decimals is done in integer arithmetic, half away from zero,
so a mean or a share never suffers a second rounding on the way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_INT = "decimal(38,0)"


def money(c: Column | str) -> Column:
    """An amount as an exact two-decimal value."""
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of amounts (``decimal(28,2)``)."""
    return F.sum(money(c))


def as_double(c: Column) -> Column:
    return c.cast("double")


def r2(c: Column) -> Column:
    """Round an exact decimal half away from zero to two decimals, as a double."""
    return F.round(c, 2).cast("double")


def _hundredths(c: Column) -> Column:
    # Values with at most two decimals become exact integers.
    return (c.cast("decimal(38,2)") * F.lit(100)).cast(_INT)


def _half_away_quotient(n: Column, d: Column) -> Column:
    """round(n / d) half away from zero, for integral decimals, computed exactly."""
    an, ad = F.abs(n), F.abs(d)
    top = an * F.lit(2) + ad
    bottom = ad * F.lit(2)
    q = ((top - top % bottom) / bottom).cast(_INT)
    negative = (n < 0) != (d < 0)
    return F.when(negative, -q).otherwise(q)


def r2_div(num: Column, den: Column) -> Column:
    """``round(num / den, 2)`` half away from zero, exactly; null when ``den`` is 0 or null.

    Both operands may be integers or decimals with at most two decimals.
    """
    n, d = _hundredths(num), _hundredths(den)
    cents = _half_away_quotient(n * F.lit(100), d)
    return F.when(d != 0, (cents / F.lit(100)).cast("double"))


def r2_pct(part: Column, whole: Column) -> Column:
    """``round(100 * part / whole, 2)``, exactly."""
    return r2_div(part.cast("decimal(38,2)") * F.lit(100), whole)


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a struct that compares without rounding: whole cents,
    then their fraction.  Exact for counts below 10^12; null on 0."""
    cents, n = _hundredths(total), F.nullif(count, F.lit(0)).cast("decimal(12,0)")
    rest = cents % n
    return F.struct(((cents - rest) / n).cast(_INT).alias("cents"), (rest.cast("decimal(24,12)") / n).alias("part"))


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ratio: the exact sum as a double over the divisor; null on 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
