"""Price arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_price(price: Column, area: Column) -> Column:
    """Price per square metre, rounded half to even to a whole number, as a long.

    NULL when the area is NULL or 0 (or the quotient does not fit a long); a negative area gives a
    negative unit price.
    """
    ratio = F.when(area != 0, price / area)
    return F.bround(ratio, 0).try_cast("long")


def rounded_mean(c: Column) -> Column:
    """Mean rounded half away from zero to a whole number, as a double; NULL when no values."""
    return F.round(F.avg(c), 0).cast("double")
