"""Calendar helpers that never depend on the session time zone.

Event times are wall-clock ``timestamp_ntz`` values. Casting one to ``date``
takes its wall-clock date directly; ``trunc`` on a date gives the month's first
day. Neither goes through the session zone, unlike ``date_trunc`` on a
timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp (or a date, unchanged)."""
    return _col(ts).cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or zone-less timestamp."""
    return F.trunc(wall_date(d), "month")


def month_offset(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (January 31 to February 1 is 1)."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def month_label(d: Column | str) -> Column:
    """A month as ``yyyy-MM`` text with a zero-padded month."""
    return F.date_format(_col(d), "yyyy-MM")
