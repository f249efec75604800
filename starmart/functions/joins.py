"""Broadcast hints for tables that are small by construction.

The calendar, parameter lists and key maps passed as arguments have a size that does not
depend on the data; they are recorded with :func:`mark_bounded`.  Every other join is left
to adaptive execution, which measures bytes at run time and splits skewed partitions.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounded tables up to this many rows are broadcast to every task.
BROADCAST_ROWS = 200_000

_BOUNDS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def mark_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Record that ``df`` has at most ``max_rows`` rows by construction; returns ``df``."""
    _BOUNDS[df] = max_rows
    return df


def keep_bound(parent: DataFrame, derived: DataFrame) -> DataFrame:
    """Carry the parent's recorded bound to a projection or filter of it."""
    known = _BOUNDS.get(parent)
    if known is not None:
        _BOUNDS[derived] = known
    return derived


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """``broadcast(df)`` when its recorded bound is small, else ``df`` unchanged."""
    known = _BOUNDS.get(df)
    return F.broadcast(df) if known is not None and known <= BROADCAST_ROWS else df
