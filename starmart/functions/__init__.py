"""Column-level functions: typing, calendar attributes, region lookup and price arithmetic."""

from starmart.functions.calendar import date_key, is_weekend, iso_day_of_week
from starmart.functions.parsing import lenient_date, lenient_double, lenient_int, well_formed
from starmart.functions.pricing import rounded_mean, unit_price
from starmart.functions.regions import default_region, distinct_region_table

__all__ = [
    "date_key",
    "default_region",
    "distinct_region_table",
    "is_weekend",
    "iso_day_of_week",
    "lenient_date",
    "lenient_double",
    "lenient_int",
    "rounded_mean",
    "well_formed",
    "unit_price",
]
