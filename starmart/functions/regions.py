"""Département-to-region lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import DEFAULT_REGIONS, OTHER_REGION


def default_region(code: Column) -> Column:
    """Region of a département code by exact text match with the built-in lookup.

    Unlisted codes give ``Other``; a NULL code gives NULL.
    """
    expr = None
    for region, codes in DEFAULT_REGIONS:
        cond = code.isin(*codes)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(OTHER_REGION)))


def distinct_region_table(regions: DataFrame) -> DataFrame:
    """One row per code of a caller-supplied (code_departement, region_name) table.

    Repeated codes collapse to one row (the smallest name), so a lookup never multiplies rows.
    """
    return regions.where(F.col("code_departement").isNotNull()).groupBy("code_departement").agg(
        F.min("region_name").alias("region_name")
    )
