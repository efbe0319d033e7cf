"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The input folder holds ``mutation_lines.parquet`` (landed extract lines, all text, with the
``file_id`` of their file), ``extract_files.parquet`` (the landing-zone manifest) and
``dept_regions.parquet`` (a caller's département-to-region table). Jobs that store tables write
them to a fresh folder under the session's ``spark.checkpoint.dir``.

Jobs return lazy DataFrames. Those that read the cleaned rows more than once store them there
too, so that the result can still be computed when the caller acts on it; jobs that store the
warehouse delete that copy themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import cleaning
from starmart.plans import ingest as ingest_plan
from starmart.plans import communes, increments, market, neighbourhood, price_models, price_sketches, quality
from starmart.plans import warehouse as wh_plan
from starmart.operators.keys import assign_dense_key
from starmart.session import scratch_path, stored_once
from starmart.sources.extracts import parse_source, type_source
from starmart.sources.landing import files_missing_columns
from starmart.sources.tables import read_dept_regions, read_extract_files, read_mutation_lines

# Ad-hoc SQL run by :func:`adhoc_sql` when no text is given: value sold per type and quarter.
DEFAULT_ADHOC_SQL = """
SELECT t.type_local, d.quarter, SUM(f.valeur_fonciere) AS total_value
FROM fact_transactions f, dim_property_type t, dim_date d
WHERE f.property_type_sk = t.property_type_sk AND f.date_sk = d.date_sk
GROUP BY t.type_local, d.quarter
"""


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_source(read_mutation_lines(spark, tables_dir))


def _warehouse(spark: SparkSession, tables_dir: str, custom_regions: bool = False) -> wh_plan.Warehouse:
    regions = read_dept_regions(spark, tables_dir) if custom_regions else None
    return wh_plan.build_warehouse_from_lines(read_mutation_lines(spark, tables_dir), regions)


def _stored_warehouse(spark: SparkSession, tables_dir: str) -> str:
    """Build the warehouse from the source lines, store it in a fresh folder and return that folder."""
    root = scratch_path(spark, "warehouse")
    wh = _warehouse(spark, tables_dir)
    wh_plan.write_warehouse(wh, root)
    wh.release()
    return root


# Source typing and cleaning rules.


def lenient_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source line with the twelve columns typed; malformed cells become NULL."""
    return type_source(read_mutation_lines(spark, tables_dir))


def strict_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source line typed strictly: the job fails on the first malformed typed cell."""
    return parse_source(read_mutation_lines(spark, tables_dir), strict=True)


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sale-date text with the calendar date it names."""
    return quality.parse_dates(read_mutation_lines(spark, tables_dir))


def filter_positive_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed source rows with a positive price."""
    return cleaning.drop_non_positive_price(_parsed(spark, tables_dir))


def filter_residential_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed source rows passing the price rule, then the residential area rule."""
    return cleaning.drop_residential_without_area(cleaning.drop_non_positive_price(_parsed(spark, tables_dir)))


def dedupe_dispositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows reduced to one per (id_mutation, numero_disposition)."""
    valid = cleaning.drop_residential_without_area(cleaning.drop_non_positive_price(_parsed(spark, tables_dir)))
    return cleaning.dedupe_dispositions(valid)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sale rows: typed, filtered, one per disposition, with year, month and unit price."""
    return cleaning.clean_transactions(_parsed(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row yield report of the cleaning."""
    parsed = _parsed(spark, tables_dir)
    return quality.cleaning_funnel(parsed, cleaning.clean_transactions(parsed))


def rejected_rows_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each cleaning rule rejects, per département."""
    parsed = _parsed(spark, tables_dir)
    return quality.rejected_rows_by_rule(parsed, cleaning.clean_transactions(parsed))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last cleaned sale date."""
    return wh_plan.date_bounds(cleaning.clean_transactions(_parsed(spark, tables_dir)))


def departement_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source département code with its default region."""
    return quality.departement_regions(read_mutation_lines(spark, tables_dir))


def commune_spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location keys with more than one spelling among cleaned rows."""
    return quality.commune_spelling_conflicts(cleaning.clean_transactions(_parsed(spark, tables_dir)))


def mutation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sale over its cleaned dispositions."""
    return market.mutation_summary(cleaning.clean_transactions(_parsed(spark, tables_dir)))


def repeat_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels sold again, with the price change since the sale before."""
    lines = read_mutation_lines(spark, tables_dir)
    return market.repeat_sales(cleaning.clean_transactions(parse_source(lines)), lines)


def large_dispositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispositions spread over many raw lines."""
    return quality.large_dispositions(read_mutation_lines(spark, tables_dir))


def malformed_cells_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed column, cells that would silently become NULL."""
    return quality.malformed_cells_report(read_mutation_lines(spark, tables_dir))


def raw_line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding exact repeated lines."""
    return quality.raw_line_duplicates(read_mutation_lines(spark, tables_dir), read_extract_files(spark, tables_dir))


# The warehouse tables.


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension."""
    return _warehouse(spark, tables_dir).dim_date


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension."""
    return _warehouse(spark, tables_dir).dim_location


def dim_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property-type dimension."""
    return _warehouse(spark, tables_dir).dim_property_type


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact keyed to the three dimensions."""
    return _warehouse(spark, tables_dir).fact_transactions


def unresolved_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose surrogate keys did not resolve, per key."""
    return market.unresolved_fact_keys(_warehouse(spark, tables_dir))


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the warehouse; row count of each stored table."""
    return wh_plan.stored_row_counts(spark, _stored_warehouse(spark, tables_dir))


def partition_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored fact partition."""
    fact = wh_plan.read_stored_fact(spark, _stored_warehouse(spark, tables_dir))
    return fact.groupBy("year", "code_departement").agg(F.count(F.lit(1)).alias("facts"))


def partition_slice(spark: SparkSession, tables_dir: str, year: int = 2023, code_departement: str = "75") -> DataFrame:
    """Facts of one stored (year, département) partition; only that partition is read."""
    fact = wh_plan.read_stored_fact(spark, _stored_warehouse(spark, tables_dir))
    return fact.where((F.col("year") == year) & (F.col("code_departement") == code_departement))


def fact_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact read back, with the ``departement`` alias column."""
    fact = wh_plan.read_stored_fact(spark, _stored_warehouse(spark, tables_dir))
    return fact.withColumn("departement", F.col("code_departement"))


def warehouse_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the stored tables as SQL views; one row per view with its row count."""
    root = _stored_warehouse(spark, tables_dir)
    names = wh_plan.register_views(spark, root)
    return wh_plan.row_counts({n: spark.table(n) for n in names}, name_column="view_name")


def adhoc_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run SQL text over the four warehouse views."""
    wh_plan.register_views(spark, _stored_warehouse(spark, tables_dir))
    return spark.sql(sql)


# Market questions.


def avg_unit_price_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.avg_unit_price_by_region(_warehouse(spark, tables_dir))


def avg_unit_price_by_custom_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.avg_unit_price_by_custom_region(_warehouse(spark, tables_dir, custom_regions=True))


def top_communes_by_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_communes_by_median(_warehouse(spark, tables_dir))


def price_by_residential_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_by_residential_type(_warehouse(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    return market.monthly_trend(_warehouse(spark, tables_dir), year)


def monthly_trend_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.monthly_trend_all_years(_warehouse(spark, tables_dir))


def weekend_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.weekend_effect(_warehouse(spark, tables_dir))


def top_communes_by_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_communes_by_average(_warehouse(spark, tables_dir))


def star_join_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.star_join_count(_warehouse(spark, tables_dir))


def sales_by_departement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.sales_by_departement(_warehouse(spark, tables_dir))


def sales_by_nature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.sales_by_nature(_warehouse(spark, tables_dir))


def yearly_trend_by_departement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.yearly_trend_by_departement(_warehouse(spark, tables_dir))


def quarterly_trend_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.quarterly_trend_by_region(_warehouse(spark, tables_dir))


def price_by_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_by_rooms(_warehouse(spark, tables_dir))


def top_communes_by_median_per_departement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_communes_by_median_per_departement(_warehouse(spark, tables_dir))


def weekday_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.weekday_distribution(_warehouse(spark, tables_dir))


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.calendar_gaps(_warehouse(spark, tables_dir))


def top_communes_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_communes_by_sales(_warehouse(spark, tables_dir))


def unit_price_deciles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.unit_price_deciles_by_type(_warehouse(spark, tables_dir))


def unit_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.unit_price_histogram(_warehouse(spark, tables_dir))


def commune_median_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.commune_median_yoy(_warehouse(spark, tables_dir))


def approx_distinct_mutations_by_departement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.approx_distinct_mutations_by_departement(_warehouse(spark, tables_dir))


def approx_median_unit_price_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.approx_median_unit_price_by_commune(_warehouse(spark, tables_dir))


def approx_unit_price_deciles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.approx_unit_price_deciles_by_region(_warehouse(spark, tables_dir))


def unit_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.unit_price_outliers(_warehouse(spark, tables_dir))


# Landing zone and ingest.


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose header lacks required columns."""
    return files_missing_columns(read_extract_files(spark, tables_dir))


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every accepted landed file, tagged with their extract."""
    return ingest_plan.landing_lines(read_extract_files(spark, tables_dir), read_mutation_lines(spark, tables_dir))


def idempotent_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing zone once per extract into a fresh raw table and return that table."""
    raw = scratch_path(spark, "raw")
    ingest_plan.ingest(spark, read_extract_files(spark, tables_dir), read_mutation_lines(spark, tables_dir), raw)
    return ingest_plan.read_raw_table(spark, raw)


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract pair: files landed, accepted, loaded and ignored."""
    return ingest_plan.ingest_report(read_extract_files(spark, tables_dir), read_mutation_lines(spark, tables_dir))


def late_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract: lines dated outside the extract's year, or undated."""
    return ingest_plan.late_registrations(landing_lines(spark, tables_dir))


def landing_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing zone, then build and store the warehouse from the raw table."""
    return ingest_plan.landing_to_warehouse(
        spark,
        read_extract_files(spark, tables_dir),
        read_mutation_lines(spark, tables_dir),
        scratch_path(spark, "raw"),
        scratch_path(spark, "warehouse"),
    )


def fact_partition_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the warehouse of extracts landed before 2024, then refresh the fact partitions touched since."""
    return ingest_plan.fact_partition_refresh(
        spark,
        read_extract_files(spark, tables_dir),
        read_mutation_lines(spark, tables_dir),
        scratch_path(spark, "raw"),
        scratch_path(spark, "warehouse"),
    )


def fact_partition_refresh_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact partition: rows before and after :func:`fact_partition_refresh`, and whether it was replaced."""
    return ingest_plan.fact_partition_refresh_changes(
        spark,
        read_extract_files(spark, tables_dir),
        read_mutation_lines(spark, tables_dir),
        scratch_path(spark, "raw"),
        scratch_path(spark, "warehouse"),
    )


def edition_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per later delivery of a loaded extract: how many mutations it would add, remove or change."""
    return ingest_plan.edition_revisions(read_extract_files(spark, tables_dir), read_mutation_lines(spark, tables_dir))


def sales_by_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.sales_by_postcode(_warehouse(spark, tables_dir))


def house_flat_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.house_flat_price_gap(_warehouse(spark, tables_dir))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.sales_cube(_warehouse(spark, tables_dir))


def dimension_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension: its stored files and their compression, and rows that differ from the built ones."""
    return wh_plan.dimension_roundtrip(_warehouse(spark, tables_dir), scratch_path(spark, "dimensions"))


def warehouse_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the warehouse of extracts landed before 2024, load the later ones into it; the stored fact afterwards."""
    return increments.incremental_load(
        spark, read_extract_files(spark, tables_dir), read_mutation_lines(spark, tables_dir), scratch_path(spark, "raw"), scratch_path(spark, "warehouse")
    )


def warehouse_edition_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the warehouse of first deliveries, bring it to the newest ones; the stored fact afterwards."""
    return increments.edition_update(
        spark, read_extract_files(spark, tables_dir), read_mutation_lines(spark, tables_dir), scratch_path(spark, "raw"), scratch_path(spark, "warehouse")
    )


# Places, prices and names.


def _cleaned_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows as a stored copy, for questions that read them several times."""
    return stored_once(clean_transactions(spark, tables_dir), "cleaned")[0]


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per house and flat sale: similar sales nearby in the year before, and their median price per m²."""
    return neighbourhood.comparable_sales(_cleaned_once(spark, tables_dir), read_mutation_lines(spark, tables_dir))


def price_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and median price per m² per tile of a web map, zoom levels 6 to 14."""
    return neighbourhood.price_map_tiles(clean_transactions(spark, tables_dir), read_mutation_lines(spark, tables_dir))


def sale_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas with many house and flat sales close together: their size, communes and median price per m²."""
    return neighbourhood.sale_hotspots(clean_transactions(spark, tables_dir), read_mutation_lines(spark, tables_dir))


def price_level_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price levels per département over three years, answered from stored summaries of the fact's partitions."""
    path = scratch_path(spark, "price-summaries")
    price_sketches.store_summaries(_warehouse(spark, tables_dir).fact_attributes, path)
    return price_sketches.rolling_price_levels(price_sketches.read_summaries(spark, path))


def quality_adjusted_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly price index of houses and of flats, 2023 = 100."""
    return price_models.quality_adjusted_price_index(clean_transactions(spark, tables_dir))


def price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated and real price per m² of the houses and flats sold in 2024."""
    return price_models.price_estimates(_cleaned_once(spark, tables_dir))


def commune_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of commune names at most two characters apart."""
    return communes.commune_name_matches(read_mutation_lines(spark, tables_dir))


def location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name a commune has had, when it was valid, and the sales keyed to it."""
    cleaned = _cleaned_once(spark, tables_dir)
    path = scratch_path(spark, "location-history")
    versions, _ = assign_dense_key(communes.name_versions(cleaned), ("code_commune", "valid_from"), "version_sk")
    wh_plan.write_dimension(versions, path)
    stored = spark.read.schema(versions.schema).parquet(path)
    sales = communes.key_to_versions(cleaned, stored).groupBy("version_sk").agg(F.count(F.lit(1)).alias("sales"))
    return stored.join(sales, "version_sk").select("code_commune", "nom_commune", "valid_from", "valid_to", "sales")
