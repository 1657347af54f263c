"""Calendar attributes of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """The date as the int yyyymmdd (2021-01-02 -> 20210102); NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(c) -> Column:
    """English three-letter weekday name: Mon .. Sun."""
    return F.date_format(_col(c), "E")


def date_parts(c) -> list[Column]:
    """year, quarter, month and day of month as ints."""
    d = _col(c)
    return [
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]
