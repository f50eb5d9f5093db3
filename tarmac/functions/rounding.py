"""Rounding and exact means.

``r2``/``r0`` round half away from zero on the shortest decimal form of a
double, which is what Spark's ``round`` does (1.005 rounds to 1.01).

Report means are means of values that already carry two decimals. Summing
them as doubles makes a half-cent tie depend on summation order, and so on
partitioning. Instead each value becomes a whole number of hundredths, the
hundredths are summed as a 64-bit integer (exact, and still an ordinary
partial/final aggregate), and the last division and rounding happen in
integer arithmetic. A group holding a NaN or infinite value falls back to the
floating-point mean, which is then NaN or infinite as it should be.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def r2(c: Column) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(c, 2)


def r0(c: Column) -> Column:
    """Round half away from zero to a whole number (kept as a double)."""
    return F.round(c, 0)


def is_finite(c: Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def hundredths(c: Column) -> Column:
    """A finite two-decimal double as a whole number of hundredths, else null.

    A two-decimal value times 100 lies within a few ulps of a whole number,
    so rounding to the nearest integer is exact and needs no decimal path.
    """
    return F.when(is_finite(c), F.rint(c * 100)).cast("long")


def int_div(a: Column, b: Column) -> Column:
    """Integral division of two longs, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def half_away_quotient(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, exactly; ``den`` > 0."""
    q = int_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def odd_only(c: Column) -> Column:
    """The value if it is NaN or infinite, else null."""
    return F.when(c.isNotNull() & ~is_finite(c), c)


def mean_of_hundredths(total: Column, n: Column, odd: Column) -> Column:
    """r2 of a mean, exactly, from the summed hundredths of the finite values, the count of all, and the sum of the odd ones."""
    exact = half_away_quotient(F.coalesce(total, F.lit(0)), n) / F.lit(100.0)
    return F.when(n == 0, F.lit(None).cast("double")).when(odd.isNotNull(), r2(odd / n)).otherwise(exact)


def exact_mean_r2(c: Column) -> Column:
    """Aggregate: r2 of the mean of a two-decimal column, computed exactly.

    Nulls are ignored, as ``avg`` does; an empty or all-null group gives null.
    """
    return mean_of_hundredths(F.sum(hundredths(c)), F.count(c), F.sum(odd_only(c)))


def remainder_of_hundredths(totals: list[Column], n: Column, odds: list[Column], whole: float = 100.0) -> Column:
    """r2(whole - the unrounded means of several columns), exactly, from sums as for :func:`mean_of_hundredths`."""
    total = reduce(add, [F.coalesce(t, F.lit(0)) for t in totals])
    odd = reduce(add, [F.coalesce(o, F.lit(0.0)) for o in odds])
    has_odd = reduce(or_, [o.isNotNull() for o in odds])
    exact = half_away_quotient(n * round(whole * 100) - total, n) / F.lit(100.0)
    return F.when(n == 0, F.lit(None).cast("double")).when(has_odd, r2(F.lit(whole) - odd / n)).otherwise(exact)


def exact_remainder_r2(cols: list[Column], whole: float = 100.0) -> Column:
    """Aggregate: r2(whole - sum of the unrounded means of ``cols``), exactly.

    All columns are read over the same rows; the rows counted are those where
    the first column is not null.
    """
    return remainder_of_hundredths([F.sum(hundredths(c)) for c in cols], F.count(cols[0]), [F.sum(odd_only(c)) for c in cols], whole)
