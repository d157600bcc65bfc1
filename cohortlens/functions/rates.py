"""Exact 4-place rates and means.

A rate is reported to 4 decimal places with ties rounded away from zero
(1/32 gives 0.0313). Rounding the double ``n / d`` cannot do that reliably,
because the quotient of two integers is usually not exact in binary (57/800 is
stored just below 0.07125). Instead the rate is computed in integer units of
1/10000:

    units(n, d) = (20000 * n + sign(n) * d) div (2 * d)

``div`` truncates toward zero, so adding half the denominator before the
division rounds half away from zero for both signs. The result is
``units / 10000``, null when ``d`` is 0 or null. With ``bigint`` inputs this is
exact up to ``n`` of about 4e14.

Means of rates are order-independent for the same reason: each rate is turned
back into its integer units, the units are summed as integers, and only the
final quotient is a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_ONE = 10000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_units(n: Column | str, d: Column | str) -> Column:
    """Integer units of ``n / d`` (1 unit = 1/10000), half away from zero; null if ``d`` is 0."""
    n, d = _col(n).cast("long"), _col(d).cast("long")
    half = F.when(n < 0, -d).otherwise(d)
    return F.call_function("div", n * (2 * UNITS_PER_ONE) + half, F.nullif(d * 2, F.lit(0)))


def rate(n: Column | str, d: Column | str) -> Column:
    """``n / d`` rounded to 4 places, ties away from zero, as a double; null if ``d`` is 0."""
    return rate_units(n, d) / F.lit(float(UNITS_PER_ONE))


def units_of(r: Column | str) -> Column:
    """Integer units of a rate that is already rounded to 4 places."""
    return F.round(_col(r) * UNITS_PER_ONE).cast("long")


def mean_rate_rounded(r: Column | str) -> Column:
    """Aggregate: mean of 4-place rates, rounded again to 4 places; null over no rows."""
    return rate(F.sum(units_of(r)), F.count(_col(r)) * UNITS_PER_ONE)


def mean_rate(r: Column | str) -> Column:
    """Aggregate: plain mean of 4-place rates, not rounded again; null over no rows."""
    n = F.count(_col(r))
    return F.when(n > 0, F.sum(units_of(r)) / (n * F.lit(float(UNITS_PER_ONE))))
