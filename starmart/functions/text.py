"""Text helpers for dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def fill_unknown(name: str, placeholder: str = UNKNOWN) -> Column:
    """The column's value, or ``placeholder`` where it is null.  Empty strings stay."""
    return F.coalesce(F.col(name), F.lit(placeholder)).alias(name)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first || ' ' || last``: null when either part is null."""
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), l_)
