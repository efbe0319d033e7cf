"""Row rules of the cleaning: price and area filters, keyed dedupe and derived sale attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.pricing import unit_price
from starmart.schemas import DISPOSITION_KEY, REQUIRED_COLUMNS, RESIDENTIAL_TYPES

# Columns that decide which row of a disposition is kept, compared in this order.
DEDUPE_ORDER: tuple[str, ...] = tuple(c for c in REQUIRED_COLUMNS if c not in DISPOSITION_KEY)


def price_ok(price: Column | None = None) -> Column:
    """Rule 1: the sale price is known and positive."""
    price = F.col("valeur_fonciere") if price is None else price
    return F.coalesce(price > 0, F.lit(False))


def area_ok(area: Column | None = None, kind: Column | None = None) -> Column:
    """Rule 2: houses, flats and untyped rows need a known, positive built area; other types pass."""
    area = F.col("surface_reelle_bati") if area is None else area
    kind = F.col("type_local") if kind is None else kind
    needs_area = kind.isNull() | kind.isin(*RESIDENTIAL_TYPES)
    bad_area = F.coalesce(area <= 0, F.lit(True))
    return ~(needs_area & bad_area)


def drop_non_positive_price(df: DataFrame) -> DataFrame:
    """Keep rows whose price is known and positive."""
    return df.where(price_ok())


def drop_residential_without_area(df: DataFrame) -> DataFrame:
    """Drop houses, flats and untyped rows whose built area is missing or not positive."""
    return df.where(area_ok())


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the first when ordered ascending by ``order``, NULL last.

    Runs as a grouped ``min`` over a struct of (is-NULL flag, value) pairs, so it is one hash
    aggregate with map-side combining: a key with very many rows is reduced on every map task
    before the shuffle instead of being sorted in one window partition. NULL keys form a group.
    """
    parts = []
    for i, c in enumerate(order):
        parts += [F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(c)]
    picked = df.groupBy(*key).agg(F.min(F.struct(*parts)).alias("_first"))
    return picked.select(*key, *[F.col(f"_first.{c}").alias(c) for c in order])


def dedupe_dispositions(df: DataFrame) -> DataFrame:
    """One row per (id_mutation, numero_disposition), chosen repeatably; areas are not summed."""
    return first_per_key(df, DISPOSITION_KEY, DEDUPE_ORDER).select(*REQUIRED_COLUMNS)


def add_sale_attributes(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` of the sale date and ``prix_m2``, the rounded price per m²."""
    d = F.col("date_mutation")
    return df.withColumns(
        {
            "year": F.year(d).cast("int"),
            "month": F.month(d).cast("tinyint"),
            "prix_m2": unit_price(F.col("valeur_fonciere"), F.col("surface_reelle_bati")),
        }
    )


def clean_transactions(parsed: DataFrame) -> DataFrame:
    """Cleaned sale rows from parsed source rows: price rule, area rule, dedupe, then attributes."""
    return add_sale_attributes(dedupe_dispositions(drop_residential_without_area(drop_non_positive_price(parsed))))
