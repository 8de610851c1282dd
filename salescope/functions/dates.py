"""Calendar keys used to group sales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(d: str | Column = "sale_date") -> Column:
    """The month of a date as 'yyyy-MM'; NULL for NULL."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM")


def weekday_num(d: str | Column = "sale_date") -> Column:
    """Day of week as a one-character string, '0' for Sunday to '6' for Saturday."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.dayofweek(c) - 1).cast("string")


def hour_key(t: str | Column = "sale_time") -> Column:
    """The HH part of an HH:MM:SS time string."""
    c = F.col(t) if isinstance(t, str) else t
    return F.substring(c, 1, 2)


def month_index(d: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(d).cast("long") * 12 + F.month(d) - 1
