"""Every job that has reference SQL returns what the SQL returns, on the small and the odd tables."""

import pytest

from frames import compare, duckdb_result
from starmart import jobs
from starmart.plans import reference_sql as ref

# Job name -> reference SQL; top-k and ordered reports are compared in order.
CHECKS = {
    "lenient_typing": ref.LENIENT_TYPING_SQL,
    "parse_dates": ref.PARSE_DATES_SQL,
    "filter_positive_price": ref.FILTER_POSITIVE_PRICE_SQL,
    "filter_residential_area": ref.FILTER_RESIDENTIAL_AREA_SQL,
    "dedupe_dispositions": ref.DEDUPE_DISPOSITIONS_SQL,
    "clean_transactions": ref.CLEAN_TRANSACTIONS_SQL,
    "cleaning_funnel": ref.CLEANING_FUNNEL_SQL,
    "rejected_rows_by_rule": ref.REJECTED_ROWS_BY_RULE_SQL,
    "date_bounds": ref.DATE_BOUNDS_SQL,
    "departement_regions": ref.DEPARTEMENT_REGIONS_SQL,
    "commune_spelling_conflicts": ref.COMMUNE_SPELLING_CONFLICTS_SQL,
    "mutation_summary": ref.MUTATION_SUMMARY_SQL,
    "repeat_sales": ref.REPEAT_SALES_SQL,
    "large_dispositions": ref.LARGE_DISPOSITIONS_SQL,
    "malformed_cells_report": ref.MALFORMED_CELLS_REPORT_SQL,
    "raw_line_duplicates": ref.RAW_LINE_DUPLICATES_SQL,
    "dim_date": ref.DIM_DATE_SQL,
    "dim_location": ref.DIM_LOCATION_SQL,
    "dim_property_type": ref.DIM_PROPERTY_TYPE_SQL,
    "fact_transactions": ref.FACT_TRANSACTIONS_SQL,
    "unresolved_fact_keys": ref.UNRESOLVED_FACT_KEYS_SQL,
    "warehouse_build": ref.WAREHOUSE_ROW_COUNTS_SQL,
    "partition_census": ref.PARTITION_CENSUS_SQL,
    "partition_slice": ref.PARTITION_SLICE_SQL,
    "fact_readback": ref.FACT_READBACK_SQL,
    "warehouse_views": ref.WAREHOUSE_VIEW_COUNTS_SQL,
    "avg_unit_price_by_custom_region": ref.AVG_UNIT_PRICE_BY_CUSTOM_REGION_SQL,
    "monthly_trend_all_years": ref.MONTHLY_TREND_ALL_YEARS_SQL,
    "top_communes_by_average": ref.TOP_COMMUNES_BY_AVERAGE_SQL,
    "star_join_count": ref.STAR_JOIN_COUNT_SQL,
    "sales_by_departement": ref.SALES_BY_DEPARTEMENT_SQL,
    "sales_by_nature": ref.SALES_BY_NATURE_SQL,
    "yearly_trend_by_departement": ref.YEARLY_TREND_BY_DEPARTEMENT_SQL,
    "quarterly_trend_by_region": ref.QUARTERLY_TREND_BY_REGION_SQL,
    "price_by_rooms": ref.PRICE_BY_ROOMS_SQL,
    "top_communes_by_median_per_departement": ref.TOP_COMMUNES_BY_MEDIAN_PER_DEPARTEMENT_SQL,
    "weekday_distribution": ref.WEEKDAY_DISTRIBUTION_SQL,
    "calendar_gaps": ref.CALENDAR_GAPS_SQL,
    "top_communes_by_sales": ref.TOP_COMMUNES_BY_SALES_SQL,
    "unit_price_deciles_by_type": ref.UNIT_PRICE_DECILES_BY_TYPE_SQL,
    "unit_price_histogram": ref.UNIT_PRICE_HISTOGRAM_SQL,
    "commune_median_yoy": ref.COMMUNE_MEDIAN_YOY_SQL,
    "unit_price_outliers": ref.UNIT_PRICE_OUTLIERS_SQL,
    "sales_by_postcode": ref.SALES_BY_POSTCODE_SQL,
    "house_flat_price_gap": ref.HOUSE_FLAT_PRICE_GAP_SQL,
    "required_columns_check": ref.REQUIRED_COLUMNS_CHECK_SQL,
    "landing_lines": ref.LANDING_LINES_SQL,
    "idempotent_ingest": ref.IDEMPOTENT_INGEST_SQL,
    "ingest_report": ref.INGEST_REPORT_SQL,
    "late_registrations": ref.LATE_REGISTRATIONS_SQL,
    "edition_revisions": ref.EDITION_REVISIONS_SQL,
    "fact_partition_refresh": ref.FACT_PARTITION_REFRESH_SQL,
    "fact_partition_refresh_changes": ref.FACT_PARTITION_REFRESH_CHANGES_SQL,
    "landing_to_warehouse": ref.LANDING_TO_WAREHOUSE_SQL,
    "warehouse_incremental_load": ref.WAREHOUSE_INCREMENTAL_LOAD_SQL,
    "warehouse_edition_update": ref.WAREHOUSE_EDITION_UPDATE_SQL,
    "sales_cube": ref.SALES_CUBE_SQL,
    "comparable_sales": ref.COMPARABLE_SALES_SQL,
    "price_map_tiles": ref.PRICE_MAP_TILES_SQL,
    "location_history": ref.LOCATION_HISTORY_SQL,
}
ORDERED = {"avg_unit_price_by_region", "top_communes_by_median", "top_communes_by_average", "top_communes_by_sales", "monthly_trend", "monthly_trend_all_years"}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_reference_sql(spark, data_root, tables, name):
    tables_dir = f"{data_root}/{tables}"
    got = getattr(jobs, name)(spark, tables_dir)
    assert compare(got, duckdb_result(tables_dir, CHECKS[name]), ordered=name in ORDERED) == []


def test_approximate_queries_stay_within_their_bounds(spark, data_root):
    tables_dir = f"{data_root}/odd"
    exact = duckdb_result(
        tables_dir,
        ref._with(ref.WAREHOUSE_CTE, "SELECT code_departement, count(DISTINCT id_mutation) AS n FROM fact_transactions GROUP BY 1"),
    )
    want = {r.code_departement if isinstance(r.code_departement, str) else None: r.n for r in exact.itertuples()}
    for r in jobs.approx_distinct_mutations_by_departement(spark, tables_dir).collect():
        assert r["approx_mutations"] >= 1 and abs(r["approx_mutations"] - want[r["code_departement"]]) <= 0.05 * want[r["code_departement"]]
    values = duckdb_result(
        tables_dir,
        ref._with(ref.WAREHOUSE_CTE, "SELECT l.region, l.code_commune, f.prix_m2 FROM fact_transactions f JOIN dim_location l USING (location_sk) WHERE f.prix_m2 IS NOT NULL"),
    )

    def within(vals, v, p):
        n = len(vals)
        return sum(x <= v for x in vals) >= (p - 0.01) * n and sum(x >= v for x in vals) >= (1 - p - 0.01) * n

    by_commune = values.groupby(values.code_commune.fillna("<null>"))["prix_m2"].apply(list).to_dict()
    for r in jobs.approx_median_unit_price_by_commune(spark, tables_dir).collect():
        assert within(by_commune[r["code_commune"] or "<null>"], r["approx_median_eur_m2"], 0.5)
    by_region = values.groupby(values.region.fillna("<null>"))["prix_m2"].apply(list).to_dict()
    for r in jobs.approx_unit_price_deciles_by_region(spark, tables_dir).collect():
        vals = by_region[r["region"] or "<null>"]
        assert r["priced"] == len(vals) and r["deciles"] == sorted(r["deciles"])
        for i, v in enumerate(r["deciles"]):
            assert within(vals, v, (i + 1) / 10)


def test_strict_typing_fails_on_the_dirty_feed(spark, data_root):
    with pytest.raises(Exception, match="malformed"):
        jobs.strict_typing(spark, f"{data_root}/sf0.001").count()


def test_adhoc_sql_runs_user_text(spark, data_root):
    out = jobs.adhoc_sql(spark, f"{data_root}/sf0.001", "SELECT count(*) AS n FROM fact_transactions WHERE departement = '75'")
    assert out.collect()[0]["n"] > 0
