"""Typing of source text: lenient (bad cell -> NULL) and strict (bad cell -> error).

All rules are native column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a 32-bit integer: optional sign, decimal digits, leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Text accepted as a double: optional sign, digits with an optional '.' fraction, optional exponent.
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text accepted as a sale date before the calendar check: four-digit year, 1-2 digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DATE_FORMAT = "yyyy-M-d"


def lenient_int(c: Column) -> Column:
    """Integer value of ``c``; NULL for anything but an in-range signed decimal integer."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def lenient_double(c: Column) -> Column:
    """Finite double value of ``c``; NULL for comma decimals, NaN, infinities and junk.

    The pattern admits no NaN or infinity text, so only an overflowing exponent is left to
    reject after the cast.
    """
    v = c.try_cast("double")
    return F.when(c.rlike(DOUBLE_PATTERN) & (F.abs(v) <= F.lit(sys.float_info.max)), v)


def lenient_date(c: Column) -> Column:
    """Calendar date named by ``YYYY-M-D`` text; NULL for other layouts, impossible days and the year 0."""
    return F.when(c.rlike(DATE_PATTERN) & (c >= "0001"), F.try_to_date(c, DATE_FORMAT))


def well_formed(c: Column, rule: Callable[[Column], Column], what: str) -> Column:
    """True for a NULL cell and one that ``rule`` can type; any other cell fails the job."""
    message = F.concat(F.lit(f"malformed {what}: '"), F.coalesce(c, F.lit("")), F.lit("'"))
    return F.when(c.isNull() | rule(c).isNotNull(), True).otherwise(F.raise_error(message).cast("boolean"))
