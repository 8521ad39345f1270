"""Calendar keys computed without a join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DATE_KEY = 0


def date_key(date: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date column; NULL stays NULL."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_or_unknown(date: Column | str) -> Column:
    """``yyyyMMdd`` key, or the unknown member's key 0 when the date is NULL."""
    return F.coalesce(date_key(date), F.lit(UNKNOWN_DATE_KEY))


def month_of_key(key: Column | str) -> Column:
    """``yyyyMM`` month number of a ``yyyyMMdd`` key (partition column of facts)."""
    k = F.col(key) if isinstance(key, str) else key
    return (k / 100).cast("int")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(end, start)
