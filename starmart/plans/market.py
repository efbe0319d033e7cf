"""Market questions answered over the star schema.

Every function takes the warehouse tables (a :class:`~starmart.plans.warehouse.Warehouse`) and
returns a lazy DataFrame. A question builds only the dimensions it needs and joins each once, by
its natural key; every dimension has one member per key, so this equals the join over surrogate
keys. Dimensions are small and joined by broadcast; the sales are grouped with map-side partial aggregation, so a département or commune holding a large share of the sales
is pre-reduced on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.pricing import rounded_mean
from starmart.operators.keys import bounded_broadcast, lookup
from starmart.operators.quantiles import exact_median, exact_percentiles
from starmart.operators.ranking import top_k, top_k_per_group
from starmart.plans.warehouse import Warehouse, location_members, with_region
from starmart.schemas import RESIDENTIAL_TYPES

# Plausible band of price per m² used to ignore outliers.
PLAUSIBLE_LOW, PLAUSIBLE_HIGH = 100, 50_000


def _with_location(wh: Warehouse, facts: DataFrame | None = None, cols=("region",)) -> DataFrame:
    """Sales with a known commune and postcode, and the given columns as their location member has them."""
    key = ["code_commune", "code_postal"]
    taken = [c for c in cols if c not in key]
    facts = (wh.cleaned if facts is None else facts).drop(*taken)
    return lookup(facts, wh.dim_location.select(*key, *taken), key, wh.row_count("dim_location"), "inner")


def _with_date(wh: Warehouse, facts: DataFrame | None = None, cols=("year", "month")) -> DataFrame:
    """Dated sales with the given calendar columns, named ``d_<column>``."""
    facts = wh.cleaned if facts is None else facts
    dim = wh.dim_date.select(F.col("full_date").alias("date_mutation"), *[F.col(c).alias(f"d_{c}") for c in cols])
    return lookup(facts, dim, ["date_mutation"], wh.row_count("dim_date"), "inner")


def _with_type(wh: Warehouse, facts: DataFrame | None = None, residential_only: bool = False) -> DataFrame:
    """Sales with a known premises type, and whether it is residential."""
    facts = wh.cleaned if facts is None else facts
    dim = wh.dim_property_type.select("type_local", "is_residential")
    if residential_only:
        dim = dim.where("is_residential")
    return lookup(facts, dim, ["type_local"], wh.row_count("dim_property_type"), "inner")


def _plausible(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("prix_m2").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH))


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "left")
    return joined.select(*[left[k] for k in keys], *[left[c] for c in left.columns if c not in keys], *[right[c] for c in right.columns if c not in keys])


def avg_unit_price_by_region(wh: Warehouse) -> DataFrame:
    """Mean price per m² (rounded) per region over all property types, highest first."""
    g = _with_location(wh).groupBy("region").agg(rounded_mean(F.col("prix_m2")).alias("avg_eur_m2"))
    return g.orderBy(F.col("avg_eur_m2").desc_nulls_last(), F.col("region").asc_nulls_last())


def avg_unit_price_by_custom_region(wh: Warehouse) -> DataFrame:
    """As :func:`avg_unit_price_by_region` on a warehouse built with the caller's region table."""
    g = _with_location(wh).groupBy("region").agg(
        rounded_mean(F.col("prix_m2")).alias("avg_eur_m2"), F.count(F.lit(1)).alias("sales")
    )
    return g.orderBy(F.col("avg_eur_m2").desc_nulls_last(), F.col("region").asc_nulls_last())


def top_communes_by_median(wh: Warehouse, k: int = 10, min_sales: int = 3) -> DataFrame:
    """The ``k`` commune names with the highest exact median price per m².

    Only plausible unit prices count, and a name needs ``min_sales`` such sales. Namesakes in
    different départements merge, as the grouping is by name.
    """
    facts = _with_location(wh, _plausible(wh.cleaned), ("nom_commune",))
    med = exact_median(facts, ["nom_commune"], "prix_m2", "median_eur_m2", count_name="sales")
    med = med.where(F.col("sales") >= min_sales).select("nom_commune", "median_eur_m2", "sales")
    return top_k(med, [F.col("median_eur_m2").desc(), F.col("nom_commune").asc_nulls_last()], k)


def price_by_residential_type(wh: Warehouse) -> DataFrame:
    """Houses against flats: number of sales and rounded mean total price."""
    g = _with_type(wh, residential_only=True).groupBy("type_local").agg(
        F.count(F.lit(1)).alias("sales"), rounded_mean(F.col("valeur_fonciere")).alias("avg_price_eur")
    )
    return g.orderBy("type_local")


def monthly_trend(wh: Warehouse, year: int = 2023) -> DataFrame:
    """Sales count and value per month of one calendar year; months without sales are absent.

    The fact's own ``year`` equals the calendar year of its date, so the year filter is applied to
    the facts before the calendar lookup.
    """
    facts = wh.cleaned.where(F.col("year") == year)
    joined = _with_date(wh, facts).where(F.col("d_year") == year)
    g = joined.groupBy(F.col("d_year").alias("year"), F.col("d_month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("valeur_fonciere").alias("total_eur")
    )
    return g.orderBy("month")


def monthly_trend_all_years(wh: Warehouse) -> DataFrame:
    """Sales count and value per calendar month over every year, in time order."""
    g = _with_date(wh).groupBy(F.col("d_year").alias("year"), F.col("d_month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("valeur_fonciere").alias("total_eur")
    )
    return g.orderBy("year", "month")


def weekend_effect(wh: Warehouse) -> DataFrame:
    """Rounded mean price per m² and count per residential type, weekend against weekday."""
    facts = _with_type(wh, _with_date(wh, cols=("is_weekend",)), residential_only=True)
    g = facts.groupBy("type_local", F.col("d_is_weekend").alias("is_weekend")).agg(
        rounded_mean(F.col("prix_m2")).alias("avg_eur_m2"), F.count(F.lit(1)).alias("sales")
    )
    return g.orderBy("type_local", "is_weekend")


def top_communes_by_average(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` commune names with the highest rounded mean price per m², no outlier filter."""
    g = _with_location(wh, cols=("nom_commune",)).groupBy("nom_commune").agg(
        rounded_mean(F.col("prix_m2")).alias("avg_eur_m2")
    )
    return top_k(g, [F.col("avg_eur_m2").desc_nulls_last(), F.col("nom_commune").asc_nulls_last()], k)


def star_join_count(wh: Warehouse) -> DataFrame:
    """Number of facts that resolve in all three dimensions through the star join."""
    facts = _with_type(wh, _with_location(wh, _with_date(wh, cols=("year",)), ("region",)))
    return facts.agg(F.count(F.lit(1)).alias("facts"))


def sales_by_departement(wh: Warehouse) -> DataFrame:
    """Sales count, total and mean price, and mean price per m² per département (NULL a group)."""
    return wh.fact_attributes.groupBy("code_departement").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("valeur_fonciere").alias("total_eur"),
        F.avg("valeur_fonciere").alias("avg_price_eur"),
        F.avg("prix_m2").alias("avg_eur_m2"),
    )


def sales_by_nature(wh: Warehouse) -> DataFrame:
    """Count and value of sales per nature of mutation and year, with the share of that year's sales."""
    g = wh.fact_attributes.groupBy("nature_mutation", "year").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("valeur_fonciere").alias("total_eur")
    )
    share = F.col("sales") / F.sum("sales").over(Window.partitionBy("year"))
    return g.withColumn("share", share.cast("double"))


def yearly_trend_by_departement(wh: Warehouse) -> DataFrame:
    """Per year and département: sales count, value and exact median price per m²."""
    keys = ["year", "code_departement"]
    totals = wh.fact_attributes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("valeur_fonciere").alias("total_eur")
    )
    med = exact_median(wh.fact_attributes, keys, "prix_m2", "median_eur_m2").drop("priced")
    return _null_safe_join(totals, med, keys)


def quarterly_trend_by_region(wh: Warehouse) -> DataFrame:
    """Quarterly sales count and rounded mean price per m² per region (three-table star join)."""
    facts = _with_location(wh, _with_date(wh, cols=("year", "quarter")), ("region",))
    return facts.groupBy("region", F.col("d_year").alias("year"), F.col("d_quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("sales"), rounded_mean(F.col("prix_m2")).alias("avg_eur_m2")
    )


def price_by_rooms(wh: Warehouse) -> DataFrame:
    """Per residential type and room count: sales, rounded mean and exact median price per m²."""
    facts = _with_type(wh, residential_only=True).select(
        "type_local", F.col("nombre_pieces_principales").alias("rooms"), "prix_m2"
    )
    keys = ["type_local", "rooms"]
    totals = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"), rounded_mean(F.col("prix_m2")).alias("avg_eur_m2"))
    med = exact_median(facts, keys, "prix_m2", "median_eur_m2").drop("priced")
    return _null_safe_join(totals, med, keys)


def top_communes_by_median_per_departement(wh: Warehouse, k: int = 3, min_sales: int = 3) -> DataFrame:
    """Within each département, the ``k`` communes with the highest exact median price per m².

    Only plausible unit prices count and a commune needs ``min_sales`` such sales. A commune whose
    sales lie in several location members (postcodes) takes the smallest of their names.
    """
    keys = ["code_departement", "code_commune"]
    facts = _with_location(wh, _plausible(wh.cleaned), ("code_departement", "nom_commune")).select(*keys, "nom_commune", "prix_m2")
    med = exact_median(facts, keys, "prix_m2", "median_eur_m2", count_name="sales").where(F.col("sales") >= min_sales)
    ranked = top_k_per_group(med, keys[:1], [F.col("median_eur_m2").desc(), F.col("code_commune").asc_nulls_last()], k)
    out = _null_safe_join(ranked, facts.groupBy(*keys).agg(F.min("nom_commune").alias("nom_commune")), keys)
    return out.select(
        "code_departement", F.col("rank").cast("int").alias("rank"), "code_commune", "nom_commune", "median_eur_m2", "sales"
    )


def weekday_distribution(wh: Warehouse) -> DataFrame:
    """Sales count and rounded mean price per m² per ISO day of week."""
    facts = _with_date(wh, cols=("day_of_week", "is_weekend"))
    g = facts.groupBy(F.col("d_day_of_week").alias("day_of_week"), F.col("d_is_weekend").alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("sales"), rounded_mean(F.col("prix_m2")).alias("avg_eur_m2")
    )
    return g.orderBy("day_of_week")


def calendar_gaps(wh: Warehouse) -> DataFrame:
    """Calendar days without any sale (holidays, missing feed days)."""
    used = wh.cleaned.select(F.col("date_mutation").alias("full_date")).distinct()
    return wh.dim_date.join(used, "full_date", "left_anti").select("date_sk", "full_date", "day_of_week", "is_weekend")


def top_communes_by_sales(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` busiest commune codes and their share of all facts (unresolved ones included)."""
    total = wh.cleaned.agg(F.count(F.lit(1)).alias("n")).scalar()
    facts = _with_location(wh, cols=("code_commune", "nom_commune"))
    g = facts.groupBy("code_commune").agg(F.count(F.lit(1)).alias("sales"), F.min("nom_commune").alias("nom_commune"))
    g = g.withColumn("share", (F.col("sales") / total).cast("double"))
    top = top_k(g, [F.col("sales").desc(), F.col("code_commune").asc_nulls_last()], k)
    return top.select("code_commune", "nom_commune", "sales", "share")


def unit_price_deciles_by_type(wh: Warehouse) -> DataFrame:
    """Exact first decile, median and ninth decile of price per m² per premises type."""
    facts = _with_type(wh).select("type_local", "prix_m2")
    return exact_percentiles(facts, ["type_local"], "prix_m2", {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def unit_price_histogram(wh: Warehouse, width: int = 1000) -> DataFrame:
    """Count of facts per region and ``width``-euro band of price per m²."""
    facts = _with_location(wh, wh.cleaned.where(F.col("prix_m2").isNotNull()))
    band = (F.floor(F.col("prix_m2") / width) * width).cast("long")
    return facts.groupBy("region", band.alias("band")).agg(F.count(F.lit(1)).alias("sales"))


def commune_median_yoy(wh: Warehouse) -> DataFrame:
    """Year-over-year change of each commune's exact median price per m² (plausible prices only)."""
    facts = _with_location(wh, _plausible(wh.cleaned).where(F.col("year").isNotNull()), ("code_commune",))
    med = exact_median(facts, ["code_commune", "year"], "prix_m2", "median_eur_m2", count_name="sales")
    prev_year = Window.partitionBy("code_commune").orderBy("year").rangeBetween(-1, -1)
    med = med.withColumn("prev_median", F.max("median_eur_m2").over(prev_year))
    change = F.lit(100.0) * (F.col("median_eur_m2") - F.col("prev_median")) / F.col("prev_median")
    return med.select("code_commune", "year", "sales", "median_eur_m2", "prev_median", change.alias("change_pct"))


def approx_distinct_mutations_by_departement(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Exact fact count and HyperLogLog++ estimate of distinct mutations per département."""
    return wh.fact_attributes.groupBy("code_departement").agg(
        F.count(F.lit(1)).alias("facts"),
        F.greatest(F.approx_count_distinct("id_mutation", rsd), F.lit(1)).cast("long").alias("approx_mutations"),
    )


def approx_median_unit_price_by_commune(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per m² per commune code, rank error at most n / ``accuracy``."""
    facts = _with_location(wh, cols=("code_commune",))
    g = facts.groupBy("code_commune").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("prix_m2", 0.5, accuracy).cast("double").alias("approx_median_eur_m2"),
    )
    return g.where(F.col("approx_median_eur_m2").isNotNull())


def approx_unit_price_deciles_by_region(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles (0.1 .. 0.9) of price per m² per region, rank error at most n / ``accuracy``."""
    probs = [i / 10 for i in range(1, 10)]
    facts = _with_location(wh)
    g = facts.groupBy("region").agg(
        F.count("prix_m2").alias("priced"),
        F.percentile_approx("prix_m2", probs, accuracy).cast("array<double>").alias("deciles"),
    )
    return g.where(F.col("priced") > 0)


def unit_price_outliers(wh: Warehouse) -> DataFrame:
    """Per département: facts with price per m² below, above the plausible band, or missing."""
    p = F.col("prix_m2")
    g = wh.fact_attributes.groupBy("code_departement").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(p < PLAUSIBLE_LOW, 1)).alias("below"),
        F.count(F.when(p > PLAUSIBLE_HIGH, 1)).alias("above"),
        F.count(F.when(p.isNull(), 1)).alias("missing"),
    )
    return g.withColumn("plausible", F.col("facts") - F.col("below") - F.col("above") - F.col("missing"))


def unresolved_fact_keys(wh: Warehouse) -> DataFrame:
    """One row: fact count, facts with each surrogate key NULL, and fully keyed facts."""
    f = wh.fact_transactions
    keys = ["date_sk", "location_sk", "property_type_sk"]
    return f.agg(
        F.count(F.lit(1)).alias("facts"),
        *[F.count(F.when(F.col(k).isNull(), 1)).alias(f"null_{k}") for k in keys],
        F.count(F.when(F.col("date_sk").isNotNull() & F.col("location_sk").isNotNull() & F.col("property_type_sk").isNotNull(), 1)).alias("fully_keyed"),
    )


def mutation_summary(cleaned: DataFrame) -> DataFrame:
    """Per mutation: cleaned dispositions, total price, first sale date and whether any part is residential."""
    return cleaned.groupBy("id_mutation").agg(
        F.count(F.lit(1)).alias("dispositions"),
        F.sum("valeur_fonciere").alias("total_eur"),
        F.min("date_mutation").alias("first_date"),
        F.coalesce(F.bool_or(F.col("type_local").isin(*RESIDENTIAL_TYPES)), F.lit(False)).alias("residential"),
    )


def repeat_sales(cleaned: DataFrame, lines: DataFrame) -> DataFrame:
    """Every resale of a parcel beside the parcel's sale before it, the input of a repeat-sales price index.

    A sale is a dated mutation at its total price. It covers all parcels on its source ``lines``,
    also on those that cleaning drops; ``parcels`` and ``prev_parcels`` say how many share each price.
    Repeated lines and several dispositions of one mutation are one sale.
    """
    sales = mutation_summary(cleaned).where(F.col("first_date").isNotNull())
    covered = lines.select("id_mutation", "id_parcelle").where(F.col("id_parcelle").isNotNull()).distinct()
    sizes = covered.groupBy("id_mutation").agg(F.count(F.lit(1)).alias("parcels"))
    sale = F.struct("id_mutation", "first_date", "total_eur", "parcels").alias("sale")
    sold = covered.join(sales.join(sizes, "id_mutation").select("id_mutation", sale), "id_mutation")
    in_time = Window.partitionBy("id_parcelle").orderBy("sale.first_date", "sale.id_mutation")
    resold = sold.withColumn("prev", F.lag("sale").over(in_time)).where(F.col("prev").isNotNull())
    return resold.select(
        "id_parcelle",
        "id_mutation",
        F.col("sale.first_date").alias("sale_date"),
        F.col("sale.total_eur").alias("price_eur"),
        F.col("prev.id_mutation").alias("prev_mutation"),
        F.col("prev.first_date").alias("prev_date"),
        F.col("prev.total_eur").alias("prev_eur"),
        (F.col("sale.total_eur") / F.col("prev.total_eur")).alias("price_ratio"),
        F.col("sale.parcels").alias("parcels"),
        F.col("prev.parcels").alias("prev_parcels"),
    )


def sales_by_postcode(wh: Warehouse, min_sales: int = 3) -> DataFrame:
    """Per location member (commune and postcode): sales and exact median price per m² (plausible prices).

    Members with fewer than ``min_sales`` plausible sales are left out, as their median says little.
    """
    key = ["code_commune", "code_postal"]
    sales = _plausible(wh.cleaned).where(F.col("code_commune").isNotNull() & F.col("code_postal").isNotNull())
    med = exact_median(sales, key, "prix_m2", "median_eur_m2", count_name="sales").where(F.col("sales") >= min_sales)
    out = lookup(med, wh.dim_location, key, wh.row_count("dim_location"), "inner")
    return out.select("code_commune", "code_postal", "nom_commune", "code_departement", "sales", "median_eur_m2")


def house_flat_price_gap(wh: Warehouse) -> DataFrame:
    """Per département: exact median price per m² of houses and of flats, and flats over houses.

    Plausible prices only; a département without one of the two types has a NULL ratio.
    """
    facts = _with_type(wh, _plausible(wh.cleaned), residential_only=True).select(
        "code_departement", "type_local", "prix_m2"
    )
    med = exact_median(facts, ["code_departement", "type_local"], "prix_m2", "median_eur_m2", count_name="sales")
    wide = med.groupBy("code_departement").agg(
        F.max(F.when(F.col("type_local") == "Maison", F.col("median_eur_m2"))).alias("house_median_eur_m2"),
        F.max(F.when(F.col("type_local") == "Appartement", F.col("median_eur_m2"))).alias("flat_median_eur_m2"),
        F.coalesce(F.max(F.when(F.col("type_local") == "Maison", F.col("sales"))), F.lit(0)).cast("long").alias("house_sales"),
        F.coalesce(F.max(F.when(F.col("type_local") == "Appartement", F.col("sales"))), F.lit(0)).cast("long").alias("flat_sales"),
    )
    return wide.withColumn("flat_to_house", F.col("flat_median_eur_m2") / F.col("house_median_eur_m2"))


def sales_cube(wh: Warehouse) -> DataFrame:
    """Sales, mutations, value and median price per m² by region, type and year, with every subtotal.

    ``all_regions``, ``all_types`` and ``all_years`` tell a subtotal from a missing value. The median is
    taken over plausible prices, of which there are at most 50,000 different ones.
    """
    key = ["code_commune", "code_postal"]
    members, rows = bounded_broadcast(with_region(location_members(wh.cleaned)).select(*key, "region"))
    facts = lookup(wh.cleaned, members, key, rows).withColumn("priced", F.when(F.col("prix_m2").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH), F.col("prix_m2")))
    by = {"region": "all_regions", "type_local": "all_types", "year": "all_years"}
    cube = facts.cube(*by).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in by.items()],
        F.count(F.lit(1)).alias("sales"),
        F.countDistinct("id_mutation").alias("mutations"),
        F.sum("valeur_fonciere").alias("total_eur"),
        F.median("priced").alias("median_eur_m2"),
    )
    return cube.where("sales > 0")  # without any sale Spark still makes a grand total
