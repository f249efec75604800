"""Calendar helpers: integer ``yyyymmdd`` date keys and day differences.

Keys are built arithmetically (``year * 10000 + month * 100 + day``) rather than through a
format string, so they stay inside generated code and cannot be hit by pattern-letter
mix-ups (``mm`` is minutes in Spark's date patterns).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(col: Column | str) -> Column:
    """``yyyymmdd`` integer key of a date; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_to_date(col: Column | str) -> Column:
    """Date of a ``yyyymmdd`` integer key; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_date(
        (c / 10000).cast("int"), ((c / 100).cast("int") % 100), (c % 100)
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (positive when ``end`` is later)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s)


def as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def date_literal(value: str | _dt.date) -> Column:
    return F.lit(as_date(value))


def key_of(value: str | _dt.date) -> int:
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def quarter_key_range(year: int, quarter: int) -> tuple[int, int]:
    """Smallest and largest date key that can fall in a calendar quarter."""
    first_month = 3 * (quarter - 1) + 1
    return (
        year * 10000 + first_month * 100 + 1,
        year * 10000 + (first_month + 2) * 100 + 31,
    )
