"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer YYYYMMDD key of a date (NULL stays NULL)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_day_of_week(d: Column) -> Column:
    """ISO weekday: Monday 1 to Sunday 7 (``dayofweek`` would give Sunday 1)."""
    return (F.weekday(d) + 1).cast("tinyint")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(d) >= 5
