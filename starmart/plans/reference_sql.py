"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark plans.

Each constant is a complete statement over tables registered as views named ``mutation_lines``,
``extract_files`` and ``dept_regions``. The statements spell every rule out in plain SQL
(window-based dedupe, row-numbered keys) rather than following the Spark plans.
"""

from __future__ import annotations

import re

from starmart.functions.parsing import DATE_PATTERN, DOUBLE_PATTERN, INTEGER_PATTERN
from starmart.schemas import DEFAULT_REGIONS, OTHER_REGION, REQUIRED_COLUMNS


def _full(pattern: str) -> str:
    return pattern.removeprefix("^").removesuffix("$")


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_full(INTEGER_PATTERN)}') THEN TRY_CAST({c} AS INTEGER) END"


def _double(c: str) -> str:
    v = f"CASE WHEN regexp_full_match({c}, '{_full(DOUBLE_PATTERN)}') THEN TRY_CAST({c} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_full(DATE_PATTERN)}') THEN CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE) END"


def _region(c: str) -> str:
    branches = " ".join(
        f"WHEN {c} IN ({', '.join(repr(x) for x in codes)}) THEN '{name.replace(chr(39), chr(39) * 2)}'"
        for name, codes in DEFAULT_REGIONS
    )
    return f"CASE WHEN {c} IS NULL THEN NULL {branches} ELSE '{OTHER_REGION}' END"


_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in REQUIRED_COLUMNS if c not in ("id_mutation", "numero_disposition"))
_COLS = ", ".join(REQUIRED_COLUMNS)

def _typed_lines_cte(source: str) -> str:
    return f"""
typed AS (
  SELECT id_mutation, date_mutation, {_int('numero_disposition')} AS numero_disposition, nature_mutation,
         {_double('valeur_fonciere')} AS valeur_fonciere, code_postal, code_commune, nom_commune,
         code_departement, type_local, {_double('surface_reelle_bati')} AS surface_reelle_bati,
         {_int('nombre_pieces_principales')} AS nombre_pieces_principales
  FROM {source}
)"""


TYPED_LINES_CTE = _typed_lines_cte("mutation_lines")


def _cleaned_cte(source: str) -> str:
    return f"""{_typed_lines_cte(source)},
parsed AS (SELECT * REPLACE ({_date('date_mutation')} AS date_mutation) FROM typed),
priced AS (SELECT * FROM parsed WHERE valeur_fonciere > 0),
valid AS (
  SELECT * FROM priced
  WHERE NOT ((type_local IS NULL OR type_local IN ('Maison', 'Appartement'))
             AND (surface_reelle_bati IS NULL OR surface_reelle_bati <= 0))
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_mutation, numero_disposition ORDER BY {_ORDER}) AS rn FROM valid
),
deduped AS (SELECT {_COLS} FROM ranked WHERE rn = 1),
cleaned AS (
  SELECT *, CAST(year(date_mutation) AS INTEGER) AS year, CAST(month(date_mutation) AS TINYINT) AS month,
         TRY_CAST(round_even(valeur_fonciere / NULLIF(surface_reelle_bati, 0), 0) AS BIGINT) AS prix_m2
  FROM deduped
)"""


CLEANED_CTE = _cleaned_cte("mutation_lines")

_WAREHOUSE_TAIL = f""",
bounds AS (SELECT min(date_mutation) AS lo, max(date_mutation) AS hi FROM cleaned),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds WHERE lo IS NOT NULL),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, d AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS TINYINT) AS quarter, CAST(month(d) AS TINYINT) AS month,
         CAST(day(d) AS TINYINT) AS day_of_month, CAST(isodow(d) AS TINYINT) AS day_of_week,
         isodow(d) IN (6, 7) AS is_weekend
  FROM days
),
spellings AS (
  SELECT code_commune, code_postal, nom_commune, code_departement,
         row_number() OVER (PARTITION BY code_commune, code_postal
                            ORDER BY nom_commune ASC NULLS FIRST, code_departement ASC NULLS FIRST) AS rn
  FROM cleaned
),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY code_commune ASC NULLS FIRST, code_postal ASC NULLS FIRST) AS BIGINT) AS location_sk,
         code_commune, code_postal, nom_commune, code_departement, {_region('code_departement')} AS region
  FROM spellings WHERE rn = 1
),
dim_property_type AS (
  SELECT CAST(row_number() OVER (ORDER BY type_local) AS BIGINT) AS property_type_sk, type_local,
         type_local IN ('Maison', 'Appartement') AS is_residential
  FROM (SELECT DISTINCT type_local FROM cleaned WHERE type_local IS NOT NULL)
),
fact_transactions AS (
  SELECT c.id_mutation, c.numero_disposition, d.date_sk, l.location_sk, p.property_type_sk, c.nature_mutation,
         c.valeur_fonciere, c.surface_reelle_bati, c.nombre_pieces_principales, c.prix_m2, c.year, c.code_departement
  FROM cleaned c
  LEFT JOIN dim_date d ON c.date_mutation = d.full_date
  LEFT JOIN dim_location l ON c.code_commune = l.code_commune AND c.code_postal = l.code_postal
  LEFT JOIN dim_property_type p ON c.type_local = p.type_local
)"""
WAREHOUSE_CTE = CLEANED_CTE + _WAREHOUSE_TAIL


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body.strip()}\n"


LENIENT_TYPING_SQL = _with(TYPED_LINES_CTE, "SELECT * FROM typed")
PARSE_DATES_SQL = f"""
SELECT date_mutation AS date_text, {_date('date_mutation')} AS sale_date, count(*) AS lines
FROM mutation_lines GROUP BY date_mutation
"""
FILTER_POSITIVE_PRICE_SQL = _with(CLEANED_CTE, "SELECT * FROM priced")
FILTER_RESIDENTIAL_AREA_SQL = _with(CLEANED_CTE, "SELECT * FROM valid")
DEDUPE_DISPOSITIONS_SQL = _with(CLEANED_CTE, "SELECT * FROM deduped")
CLEAN_TRANSACTIONS_SQL = _with(CLEANED_CTE, "SELECT * FROM cleaned")
CLEANING_FUNNEL_SQL = _with(
    CLEANED_CTE,
    """
SELECT (SELECT count(*) FROM parsed) AS rows_in, (SELECT count(*) FROM priced) AS after_price,
       (SELECT count(*) FROM valid) AS after_area, count(*) AS cleaned,
       count(*) FILTER (WHERE date_mutation IS NULL) AS null_date,
       count(*) FILTER (WHERE code_postal IS NULL) AS null_postcode,
       count(*) FILTER (WHERE type_local IS NULL) AS null_type,
       count(*) FILTER (WHERE prix_m2 IS NULL) AS null_prix_m2,
       count(*) FILTER (WHERE surface_reelle_bati = 0) AS zero_area
FROM cleaned
""",
)
REJECTED_ROWS_BY_RULE_SQL = _with(
    CLEANED_CTE
    + """,
tagged AS (
  SELECT code_departement,
         CASE WHEN NOT coalesce(valeur_fonciere > 0, false) THEN 'price'
              WHEN (type_local IS NULL OR type_local IN ('Maison', 'Appartement'))
                   AND (surface_reelle_bati IS NULL OR surface_reelle_bati <= 0) THEN 'area' END AS rule
  FROM parsed
  UNION ALL
  SELECT code_departement, 'duplicate' FROM ranked WHERE rn > 1
)""",
    "SELECT rule, code_departement, count(*) AS rejected FROM tagged WHERE rule IS NOT NULL GROUP BY ALL",
)
DATE_BOUNDS_SQL = _with(
    CLEANED_CTE, "SELECT min(date_mutation) AS min_date, max(date_mutation) AS max_date, count(date_mutation) AS dated_rows FROM cleaned"
)
DEPARTEMENT_REGIONS_SQL = f"""
SELECT code_departement, {_region('code_departement')} AS region, count(*) AS lines
FROM mutation_lines GROUP BY code_departement
"""
COMMUNE_SPELLING_CONFLICTS_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT s.code_commune, s.code_postal, count(DISTINCT (s.nom_commune, s.code_departement)) AS variants,
       any_value(k.nom_commune) AS kept_name, any_value(k.code_departement) AS kept_departement,
       (SELECT count(*) FROM cleaned c WHERE c.code_commune IS NOT DISTINCT FROM s.code_commune
          AND c.code_postal IS NOT DISTINCT FROM s.code_postal) AS cleaned_rows
FROM (SELECT DISTINCT code_commune, code_postal, nom_commune, code_departement FROM cleaned) s
JOIN spellings k ON k.rn = 1 AND k.code_commune IS NOT DISTINCT FROM s.code_commune
                 AND k.code_postal IS NOT DISTINCT FROM s.code_postal
GROUP BY s.code_commune, s.code_postal
HAVING count(*) > 1
""",
)
MUTATION_SUMMARY_SQL = _with(
    CLEANED_CTE,
    """
SELECT id_mutation, count(*) AS dispositions, sum(valeur_fonciere) AS total_eur, min(date_mutation) AS first_date,
       coalesce(bool_or(type_local IN ('Maison', 'Appartement')), false) AS residential
FROM cleaned GROUP BY id_mutation
""",
)
REPEAT_SALES_SQL = _with(
    CLEANED_CTE
    + """,
sales AS (
  SELECT id_mutation, min(date_mutation) AS sale_date, sum(valeur_fonciere) AS price_eur
  FROM cleaned GROUP BY id_mutation HAVING min(date_mutation) IS NOT NULL
),
covered AS (SELECT DISTINCT id_mutation, id_parcelle FROM mutation_lines),
sold AS (
  SELECT c.id_parcelle, s.*, (SELECT count(*) FROM covered x WHERE x.id_mutation = s.id_mutation) AS parcels,
         row_number() OVER (PARTITION BY c.id_parcelle ORDER BY s.sale_date, s.id_mutation) AS nth
  FROM covered c JOIN sales s USING (id_mutation)
)""",
    """
SELECT b.id_parcelle, b.id_mutation, b.sale_date, b.price_eur, a.id_mutation AS prev_mutation, a.sale_date AS prev_date,
       a.price_eur AS prev_eur, b.price_eur / a.price_eur AS price_ratio, b.parcels, a.parcels AS prev_parcels
FROM sold a JOIN sold b ON a.id_parcelle = b.id_parcelle AND b.nth = a.nth + 1
""",
)
LARGE_DISPOSITIONS_SQL = f"""
SELECT id_mutation, {_int('numero_disposition')} AS numero_disposition, count(*) AS lines,
       count(DISTINCT file_id) AS files, count(DISTINCT type_local) AS types
FROM mutation_lines GROUP BY ALL HAVING count(*) >= 20
"""
MALFORMED_CELLS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND ({rule}) IS NULL) AS bad_cells, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_cells FROM mutation_lines"
    for c, rule in [
        ("numero_disposition", _int("numero_disposition")),
        ("nombre_pieces_principales", _int("nombre_pieces_principales")),
        ("valeur_fonciere", _double("valeur_fonciere")),
        ("surface_reelle_bati", _double("surface_reelle_bati")),
        ("date_mutation", _date("date_mutation")),
    ]
)
RAW_LINE_DUPLICATES_SQL = """
WITH per_file AS (
  SELECT file_id, count(*) AS lines, (SELECT count(*) FROM (SELECT DISTINCT * FROM mutation_lines m2 WHERE m2.file_id = m.file_id)) AS distinct_lines
  FROM mutation_lines m GROUP BY file_id
)
SELECT p.file_id, e.file_path, p.lines, p.distinct_lines, p.lines - p.distinct_lines AS repeated_lines
FROM per_file p LEFT JOIN extract_files e USING (file_id) WHERE p.lines > p.distinct_lines
"""
DIM_DATE_SQL = _with(WAREHOUSE_CTE, "SELECT * FROM dim_date")
DIM_LOCATION_SQL = _with(WAREHOUSE_CTE, "SELECT * FROM dim_location")
DIM_PROPERTY_TYPE_SQL = _with(WAREHOUSE_CTE, "SELECT * FROM dim_property_type")
FACT_TRANSACTIONS_SQL = _with(WAREHOUSE_CTE, "SELECT * FROM fact_transactions")
FACT_READBACK_SQL = _with(WAREHOUSE_CTE, "SELECT *, code_departement AS departement FROM fact_transactions")
UNRESOLVED_FACT_KEYS_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT count(*) AS facts, count(*) FILTER (WHERE date_sk IS NULL) AS null_date_sk,
       count(*) FILTER (WHERE location_sk IS NULL) AS null_location_sk,
       count(*) FILTER (WHERE property_type_sk IS NULL) AS null_property_type_sk,
       count(*) FILTER (WHERE date_sk IS NOT NULL AND location_sk IS NOT NULL AND property_type_sk IS NOT NULL) AS fully_keyed
FROM fact_transactions
""",
)
WAREHOUSE_ROW_COUNTS_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_property_type', count(*) FROM dim_property_type
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
""",
)
WAREHOUSE_VIEW_COUNTS_SQL = WAREHOUSE_ROW_COUNTS_SQL.replace("AS table_name", "AS view_name")
PARTITION_CENSUS_SQL = _with(WAREHOUSE_CTE, "SELECT year, code_departement, count(*) AS facts FROM fact_transactions GROUP BY ALL")
PARTITION_SLICE_SQL = _with(WAREHOUSE_CTE, "SELECT * FROM fact_transactions WHERE year = 2023 AND code_departement = '75'")

AVG_UNIT_PRICE_BY_CUSTOM_REGION_SQL = _with(
    WAREHOUSE_CTE + ",\nregion_lookup AS (SELECT code_departement, min(region_name) AS region_name FROM dept_regions GROUP BY code_departement)",
    """
SELECT CASE WHEN l.code_departement IS NULL THEN NULL ELSE coalesce(r.region_name, 'Other') END AS region,
       CAST(round(avg(f.prix_m2)) AS DOUBLE) AS avg_eur_m2, count(*) AS sales
FROM fact_transactions f JOIN dim_location l USING (location_sk)
LEFT JOIN region_lookup r ON r.code_departement = l.code_departement
GROUP BY 1 ORDER BY avg_eur_m2 DESC NULLS LAST
""",
)
MONTHLY_TREND_ALL_YEARS_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT d.year, d.month, count(*) AS sales, sum(f.valeur_fonciere) AS total_eur
FROM fact_transactions f JOIN dim_date d USING (date_sk)
GROUP BY d.year, d.month ORDER BY d.year, d.month
""",
)
TOP_COMMUNES_BY_AVERAGE_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT l.nom_commune, CAST(round(avg(f.prix_m2)) AS DOUBLE) AS avg_eur_m2
FROM fact_transactions f JOIN dim_location l USING (location_sk)
GROUP BY l.nom_commune ORDER BY avg_eur_m2 DESC NULLS LAST, l.nom_commune ASC NULLS LAST LIMIT 10
""",
)
STAR_JOIN_COUNT_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT count(*) AS facts FROM fact_transactions f
JOIN dim_date d USING (date_sk) JOIN dim_location l USING (location_sk) JOIN dim_property_type p USING (property_type_sk)
""",
)
SALES_BY_DEPARTEMENT_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT code_departement, count(*) AS sales, sum(valeur_fonciere) AS total_eur, avg(valeur_fonciere) AS avg_price_eur,
       avg(prix_m2) AS avg_eur_m2
FROM fact_transactions GROUP BY code_departement
""",
)
SALES_BY_NATURE_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT nature_mutation, year, count(*) AS sales, sum(valeur_fonciere) AS total_eur,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM fact_transactions GROUP BY nature_mutation, year
""",
)
YEARLY_TREND_BY_DEPARTEMENT_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT year, code_departement, count(*) AS sales, sum(valeur_fonciere) AS total_eur,
       CAST(median(prix_m2) AS DOUBLE) AS median_eur_m2
FROM fact_transactions GROUP BY year, code_departement
""",
)
QUARTERLY_TREND_BY_REGION_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT l.region, d.year, d.quarter, count(*) AS sales, CAST(round(avg(f.prix_m2)) AS DOUBLE) AS avg_eur_m2
FROM fact_transactions f JOIN dim_date d USING (date_sk) JOIN dim_location l USING (location_sk)
GROUP BY l.region, d.year, d.quarter
""",
)
PRICE_BY_ROOMS_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT p.type_local, f.nombre_pieces_principales AS rooms, count(*) AS sales,
       CAST(round(avg(f.prix_m2)) AS DOUBLE) AS avg_eur_m2, CAST(median(f.prix_m2) AS DOUBLE) AS median_eur_m2
FROM fact_transactions f JOIN dim_property_type p USING (property_type_sk)
WHERE p.is_residential GROUP BY p.type_local, f.nombre_pieces_principales
""",
)
TOP_COMMUNES_BY_MEDIAN_PER_DEPARTEMENT_SQL = _with(
    WAREHOUSE_CTE
    + """,
per_commune AS (
  SELECT l.code_departement, l.code_commune, min(l.nom_commune) AS nom_commune,
         CAST(median(f.prix_m2) AS DOUBLE) AS median_eur_m2, count(*) AS sales
  FROM fact_transactions f JOIN dim_location l USING (location_sk)
  WHERE f.prix_m2 BETWEEN 100 AND 50000
  GROUP BY l.code_departement, l.code_commune HAVING count(*) >= 3
),
ranked_communes AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY code_departement ORDER BY median_eur_m2 DESC, code_commune ASC NULLS LAST) AS INTEGER) AS rank
  FROM per_commune
)""",
    """
SELECT code_departement, rank, code_commune, nom_commune, median_eur_m2, sales FROM ranked_communes WHERE rank <= 3
""",
)
WEEKDAY_DISTRIBUTION_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT d.day_of_week, d.is_weekend, count(*) AS sales, CAST(round(avg(f.prix_m2)) AS DOUBLE) AS avg_eur_m2
FROM fact_transactions f JOIN dim_date d USING (date_sk) GROUP BY d.day_of_week, d.is_weekend
""",
)
CALENDAR_GAPS_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT date_sk, full_date, day_of_week, is_weekend FROM dim_date
WHERE date_sk NOT IN (SELECT date_sk FROM fact_transactions WHERE date_sk IS NOT NULL)
""",
)
TOP_COMMUNES_BY_SALES_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT l.code_commune, min(l.nom_commune) AS nom_commune, count(*) AS sales,
       count(*) / (SELECT count(*) FROM fact_transactions) AS share
FROM fact_transactions f JOIN dim_location l USING (location_sk)
GROUP BY l.code_commune ORDER BY sales DESC, l.code_commune ASC NULLS LAST LIMIT 10
""",
)
UNIT_PRICE_DECILES_BY_TYPE_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT p.type_local, count(f.prix_m2) AS priced, quantile_cont(f.prix_m2, 0.1) AS p10,
       quantile_cont(f.prix_m2, 0.5) AS p50, quantile_cont(f.prix_m2, 0.9) AS p90
FROM fact_transactions f JOIN dim_property_type p USING (property_type_sk)
GROUP BY p.type_local HAVING count(f.prix_m2) > 0
""",
)
UNIT_PRICE_HISTOGRAM_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT l.region, CAST(floor(f.prix_m2 / 1000) * 1000 AS BIGINT) AS band, count(*) AS sales
FROM fact_transactions f JOIN dim_location l USING (location_sk)
WHERE f.prix_m2 IS NOT NULL GROUP BY ALL
""",
)
COMMUNE_MEDIAN_YOY_SQL = _with(
    WAREHOUSE_CTE
    + """,
yearly AS (
  SELECT l.code_commune, f.year, count(*) AS sales, CAST(median(f.prix_m2) AS DOUBLE) AS median_eur_m2
  FROM fact_transactions f JOIN dim_location l USING (location_sk)
  WHERE f.prix_m2 BETWEEN 100 AND 50000 AND f.year IS NOT NULL
  GROUP BY l.code_commune, f.year
)""",
    """
SELECT y.code_commune, y.year, y.sales, y.median_eur_m2, p.median_eur_m2 AS prev_median,
       100 * (y.median_eur_m2 - p.median_eur_m2) / p.median_eur_m2 AS change_pct
FROM yearly y LEFT JOIN yearly p ON p.code_commune IS NOT DISTINCT FROM y.code_commune AND p.year = y.year - 1
""",
)
UNIT_PRICE_OUTLIERS_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT code_departement, count(*) AS facts, count(*) FILTER (WHERE prix_m2 < 100) AS below,
       count(*) FILTER (WHERE prix_m2 > 50000) AS above, count(*) FILTER (WHERE prix_m2 IS NULL) AS missing,
       count(*) FILTER (WHERE prix_m2 BETWEEN 100 AND 50000) AS plausible
FROM fact_transactions GROUP BY code_departement
""",
)

_ACCEPTED_CTE = f"""
described AS (
  SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name,
         CASE WHEN header_line IS NOT NULL THEN list_filter([{', '.join(repr(c) for c in REQUIRED_COLUMNS)}],
              lambda c: NOT list_contains(string_split(header_line, ','), c)) END AS missing_columns
  FROM extract_files
),
accepted AS (
  SELECT *, CAST(regexp_extract(file_name, '^extract_([0-9]{{4}})_dep([0-9A-Z]{{2,3}})\\.csv\\.gz$', 1) AS INTEGER) AS extract_year,
         regexp_extract(file_name, '^extract_([0-9]{{4}})_dep([0-9A-Z]{{2,3}})\\.csv\\.gz$', 2) AS extract_departement
  FROM described
  WHERE regexp_full_match(file_name, 'extract_([0-9]{{4}})_dep([0-9A-Z]{{2,3}})\\.csv\\.gz')
    AND size_bytes > 0 AND len(missing_columns) = 0
),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_year, extract_departement ORDER BY modified_at, file_path) AS rn
    FROM accepted
  ) WHERE rn = 1
)"""

REQUIRED_COLUMNS_CHECK_SQL = _with(
    _ACCEPTED_CTE, "SELECT file_id, file_path, missing_columns FROM described WHERE header_line IS NOT NULL AND len(missing_columns) > 0"
)
LANDING_LINES_SQL = _with(
    _ACCEPTED_CTE,
    f"SELECT {', '.join('m.' + c for c in REQUIRED_COLUMNS)}, a.extract_year, a.extract_departement, a.file_path "
    "FROM mutation_lines m JOIN accepted a USING (file_id)",
)
ACCEPTED_LINES_SQL = _with(
    _ACCEPTED_CTE,
    f"SELECT {', '.join('m.' + c for c in REQUIRED_COLUMNS)} FROM mutation_lines m JOIN accepted a USING (file_id)",
)
IDEMPOTENT_INGEST_SQL = _with(
    _ACCEPTED_CTE,
    f"SELECT {', '.join('m.' + c for c in REQUIRED_COLUMNS)}, c.extract_year, c.extract_departement, c.file_path "
    "FROM mutation_lines m JOIN chosen c USING (file_id)",
)
LATE_REGISTRATIONS_SQL = _with(
    _ACCEPTED_CTE,
    f"""
SELECT a.extract_year, a.extract_departement, count(*) AS lines,
       count(*) FILTER (WHERE year({_date('m.date_mutation')}) < a.extract_year) AS late_lines,
       count(*) FILTER (WHERE year({_date('m.date_mutation')}) > a.extract_year) AS ahead_lines,
       count(*) FILTER (WHERE {_date('m.date_mutation')} IS NULL) AS undated_lines
FROM mutation_lines m JOIN accepted a USING (file_id) GROUP BY ALL
""",
)
INGEST_REPORT_SQL = _with(
    _ACCEPTED_CTE
    + """,
named AS (
  SELECT *, CAST(regexp_extract(file_name, '^extract_([0-9]{4})_dep([0-9A-Za-z]+)\\.csv\\.gz(\\.part)?$', 1) AS INTEGER) AS r_year,
         regexp_extract(file_name, '^extract_([0-9]{4})_dep([0-9A-Za-z]+)\\.csv\\.gz(\\.part)?$', 2) AS r_dep
  FROM described WHERE regexp_full_match(file_name, 'extract_([0-9]{4})_dep([0-9A-Za-z]+)\\.csv\\.gz(\\.part)?')
)""",
    """
SELECT n.r_year AS extract_year, n.r_dep AS extract_departement, count(*) AS files,
       count(*) FILTER (WHERE n.file_id IN (SELECT file_id FROM accepted)) AS accepted,
       any_value(c.file_path) AS loaded_file,
       coalesce((SELECT count(*) FROM mutation_lines m WHERE m.file_id = any_value(c.file_id)), 0) AS loaded_lines,
       count(*) - CASE WHEN any_value(c.file_id) IS NULL THEN 0 ELSE 1 END AS ignored
FROM named n LEFT JOIN chosen c ON c.extract_year = n.r_year AND c.extract_departement = n.r_dep
GROUP BY n.r_year, n.r_dep
""",
)
_INGESTED_CLEANED_CTE = (
    _ACCEPTED_CTE
    + ",\ningested AS (SELECT m.* FROM mutation_lines m JOIN chosen c USING (file_id)),"
    + _cleaned_cte("ingested")
)
STREAMING_CLEAN_TRANSACTIONS_SQL = _with(_INGESTED_CLEANED_CTE, "SELECT * FROM cleaned")
STREAMING_MONTHLY_VOLUME_SQL = _with(
    _INGESTED_CLEANED_CTE,
    """
SELECT year, month, code_departement, count(*) AS sales, sum(valeur_fonciere) AS total_eur
FROM cleaned WHERE date_mutation IS NOT NULL GROUP BY ALL
""",
)
LANDING_TO_WAREHOUSE_SQL = _with(
    _INGESTED_CLEANED_CTE + _WAREHOUSE_TAIL,
    """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_property_type', count(*) FROM dim_property_type
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
""",
)


def _named_cleaned_cte(source: str, prefix: str) -> str:
    """The cleaning CTE chain over ``source`` with every CTE name prefixed."""
    cte = _cleaned_cte(source)
    for name in ("typed", "parsed", "priced", "valid", "ranked", "deduped", "cleaned"):
        cte = re.sub(rf"\b{name}\b(?= AS \()|(?<=FROM ){name}\b", prefix + name, cte)
    return cte


_REFRESH_CTE = (
    _ACCEPTED_CTE
    + """,
landed AS (
  SELECT m.*, c.modified_at AS landed_at FROM mutation_lines m JOIN chosen c USING (file_id)
),
old_lines AS (SELECT * EXCLUDE (landed_at) FROM landed WHERE landed_at < TIMESTAMP '2024-01-01 00:00:00'),
new_lines AS (SELECT * EXCLUDE (landed_at) FROM landed WHERE NOT (landed_at < TIMESTAMP '2024-01-01 00:00:00')),"""
    + _named_cleaned_cte("old_lines", "")
    + _WAREHOUSE_TAIL
    + ",\n"
    + _named_cleaned_cte("new_lines", "n_")
    + """,
new_facts AS (
  SELECT c.id_mutation, c.numero_disposition, d.date_sk, l.location_sk, p.property_type_sk, c.nature_mutation,
         c.valeur_fonciere, c.surface_reelle_bati, c.nombre_pieces_principales, c.prix_m2, c.year, c.code_departement
  FROM n_cleaned c
  LEFT JOIN dim_date d ON c.date_mutation = d.full_date
  LEFT JOIN dim_location l ON c.code_commune = l.code_commune AND c.code_postal = l.code_postal
  LEFT JOIN dim_property_type p ON c.type_local = p.type_local
),
touched AS (SELECT DISTINCT year, code_departement FROM new_facts),
refreshed AS (
  SELECT * FROM new_facts
  UNION ALL
  SELECT f.* FROM fact_transactions f
  WHERE NOT EXISTS (
    SELECT 1 FROM touched t
    WHERE t.year IS NOT DISTINCT FROM f.year AND t.code_departement IS NOT DISTINCT FROM f.code_departement
  )
)"""
)
FACT_PARTITION_REFRESH_SQL = _with(_REFRESH_CTE, "SELECT * FROM refreshed")
FACT_PARTITION_REFRESH_CHANGES_SQL = _with(
    _REFRESH_CTE
    + """,
states AS (
  SELECT year, code_departement, 1 AS b, 0 AS a, false AS r FROM fact_transactions
  UNION ALL SELECT year, code_departement, 0, 1, false FROM refreshed
  UNION ALL SELECT year, code_departement, 0, 0, true FROM touched
)""",
    """
SELECT year, code_departement, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after, bool_or(r) AS replaced
FROM states GROUP BY year, code_departement
""",
)
EDITION_REVISIONS_SQL = _with(
    _ACCEPTED_CTE
    + f""",
later AS (
  SELECT a.file_id, a.extract_year, a.extract_departement, c.file_id AS loaded_file_id
  FROM accepted a JOIN chosen c USING (extract_year, extract_departement) WHERE a.file_id <> c.file_id
),
mutations AS (
  SELECT file_id, id_mutation, list_sort(list(DISTINCT CAST(({_COLS}) AS VARCHAR))) AS lines
  FROM mutation_lines GROUP BY file_id, id_mutation
)""",
    """
SELECT l.*,
  (SELECT count(*) FROM mutations n WHERE n.file_id = l.file_id AND n.id_mutation NOT IN
     (SELECT id_mutation FROM mutations o WHERE o.file_id = l.loaded_file_id)) AS added,
  (SELECT count(*) FROM mutations o WHERE o.file_id = l.loaded_file_id AND o.id_mutation NOT IN
     (SELECT id_mutation FROM mutations n WHERE n.file_id = l.file_id)) AS removed,
  (SELECT count(*) FROM mutations n JOIN mutations o USING (id_mutation)
   WHERE n.file_id = l.file_id AND o.file_id = l.loaded_file_id AND n.lines <> o.lines) AS changed,
  (SELECT count(*) FROM mutations n JOIN mutations o USING (id_mutation)
   WHERE n.file_id = l.file_id AND o.file_id = l.loaded_file_id AND n.lines = o.lines) AS unchanged
FROM later l
""",
)
SALES_BY_POSTCODE_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT l.code_commune, l.code_postal, l.nom_commune, l.code_departement, count(*) AS sales,
       CAST(median(f.prix_m2) AS DOUBLE) AS median_eur_m2
FROM fact_transactions f JOIN dim_location l USING (location_sk)
WHERE f.prix_m2 BETWEEN 100 AND 50000
GROUP BY l.location_sk, l.code_commune, l.code_postal, l.nom_commune, l.code_departement HAVING count(*) >= 3
""",
)
HOUSE_FLAT_PRICE_GAP_SQL = _with(
    WAREHOUSE_CTE
    + """,
per_type AS (
  SELECT f.code_departement, p.type_local, CAST(median(f.prix_m2) AS DOUBLE) AS m, count(*) AS n
  FROM fact_transactions f JOIN dim_property_type p USING (property_type_sk)
  WHERE p.is_residential AND f.prix_m2 BETWEEN 100 AND 50000
  GROUP BY f.code_departement, p.type_local
)""",
    """
SELECT code_departement,
       max(m) FILTER (WHERE type_local = 'Maison') AS house_median_eur_m2,
       max(m) FILTER (WHERE type_local = 'Appartement') AS flat_median_eur_m2,
       coalesce(max(n) FILTER (WHERE type_local = 'Maison'), 0) AS house_sales,
       coalesce(max(n) FILTER (WHERE type_local = 'Appartement'), 0) AS flat_sales,
       max(m) FILTER (WHERE type_local = 'Appartement') / max(m) FILTER (WHERE type_local = 'Maison') AS flat_to_house
FROM per_type GROUP BY code_departement
""",
)


def _updated_cte(files: str) -> str:
    """Facts after a warehouse of ``old_lines`` was brought to ``all_lines``; ``files`` defines both."""
    return (
        files
        + ","
        + _named_cleaned_cte("old_lines", "")
        + _WAREHOUSE_TAIL
        + ",\n"
        + _named_cleaned_cte("all_lines", "a_")
        + """,
locations AS (
  SELECT location_sk, code_commune, code_postal FROM dim_location
  UNION ALL
  SELECT (SELECT max(location_sk) FROM dim_location) + row_number() OVER (ORDER BY code_commune NULLS FIRST, code_postal NULLS FIRST), *
  FROM (SELECT code_commune, code_postal FROM a_cleaned EXCEPT SELECT code_commune, code_postal FROM dim_location)
),
types AS (
  SELECT property_type_sk, type_local FROM dim_property_type
  UNION ALL
  SELECT (SELECT max(property_type_sk) FROM dim_property_type) + row_number() OVER (ORDER BY type_local), *
  FROM (SELECT type_local FROM a_cleaned WHERE type_local IS NOT NULL EXCEPT SELECT type_local FROM dim_property_type)
),
updated AS (
  SELECT c.id_mutation, c.numero_disposition, CAST(strftime(c.date_mutation, '%Y%m%d') AS INTEGER) AS date_sk,
         CAST(l.location_sk AS BIGINT) AS location_sk, CAST(t.property_type_sk AS BIGINT) AS property_type_sk, c.nature_mutation,
         c.valeur_fonciere, c.surface_reelle_bati, c.nombre_pieces_principales, c.prix_m2, c.year, c.code_departement
  FROM a_cleaned c
  LEFT JOIN locations l ON c.code_commune = l.code_commune AND c.code_postal = l.code_postal
  LEFT JOIN types t ON c.type_local = t.type_local
)"""
    )


WAREHOUSE_INCREMENTAL_LOAD_SQL = _with(
    _updated_cte(
        _ACCEPTED_CTE
        + """,
all_lines AS (SELECT m.* FROM mutation_lines m JOIN chosen c USING (file_id)),
old_lines AS (
  SELECT m.* FROM mutation_lines m JOIN chosen c USING (file_id) WHERE c.modified_at < TIMESTAMP '2024-01-01 00:00:00'
)"""
    ),
    "SELECT * FROM updated",
)
WAREHOUSE_EDITION_UPDATE_SQL = _with(
    _updated_cte(
        _ACCEPTED_CTE
        + """,
newest AS (
  SELECT file_id FROM accepted
  QUALIFY row_number() OVER (PARTITION BY extract_year, extract_departement ORDER BY modified_at DESC, file_path DESC) = 1
),
all_lines AS (SELECT m.* FROM mutation_lines m JOIN newest USING (file_id)),
old_lines AS (SELECT m.* FROM mutation_lines m JOIN chosen c USING (file_id))"""
    ),
    "SELECT * FROM updated",
)
SALES_CUBE_SQL = _with(
    WAREHOUSE_CTE,
    """
SELECT l.region, t.type_local, f.year, grouping(l.region) = 1 AS all_regions, grouping(t.type_local) = 1 AS all_types,
       grouping(f.year) = 1 AS all_years, count(*) AS sales, count(DISTINCT f.id_mutation) AS mutations,
       sum(f.valeur_fonciere) AS total_eur, median(f.prix_m2) FILTER (WHERE f.prix_m2 BETWEEN 100 AND 50000) AS median_eur_m2
FROM fact_transactions f LEFT JOIN dim_location l USING (location_sk) LEFT JOIN dim_property_type t USING (property_type_sk)
GROUP BY CUBE (l.region, t.type_local, f.year)
""",
)
_LOCATED_CTE = (
    CLEANED_CTE
    + f""",
points AS (
  SELECT DISTINCT id_mutation, {_int('numero_disposition')} AS numero_disposition, {_double('longitude')} AS lon, {_double('latitude')} AS lat
  FROM mutation_lines
),
located AS (
  SELECT c.*, p.lon, p.lat
  FROM cleaned c
  JOIN (SELECT id_mutation, numero_disposition, avg(lon) AS lon, avg(lat) AS lat FROM points
        WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY ALL) p
    ON c.id_mutation = p.id_mutation AND c.numero_disposition IS NOT DISTINCT FROM p.numero_disposition
  WHERE c.type_local IN ('Maison', 'Appartement') AND c.date_mutation IS NOT NULL AND c.prix_m2 BETWEEN 100 AND 50000
)"""
)
COMPARABLE_SALES_SQL = _with(
    _LOCATED_CTE,
    """
SELECT a.id_mutation, a.numero_disposition, a.prix_m2, count(b.prix_m2) AS comparables, median(b.prix_m2) AS comparable_eur_m2
FROM located a
LEFT JOIN located b
  ON a.type_local = b.type_local AND a.id_mutation <> b.id_mutation AND a.date_mutation - b.date_mutation BETWEEN 1 AND 365
 AND 2 * 6371000 * asin(sqrt(power(sin(radians(a.lat - b.lat) / 2), 2)
                             + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(a.lon - b.lon) / 2), 2))) <= 500
GROUP BY ALL
""",
)
PRICE_MAP_TILES_SQL = _with(
    _LOCATED_CTE,
    """
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(2 ** zoom * (lon + 180) / 360) AS INTEGER) AS tile_x,
       CAST(floor(2 ** zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS INTEGER) AS tile_y,
       count(*) AS sales, median(prix_m2) AS median_eur_m2
FROM located, range(6, 15) z(zoom)
WHERE lon >= -180 AND lon < 180 AND abs(lat) <= 85.0511 GROUP BY ALL
""",
)
LOCATION_HISTORY_SQL = _with(
    CLEANED_CTE
    + """,
named AS (
  SELECT code_commune, year, nom_commune FROM cleaned WHERE date_mutation IS NOT NULL GROUP BY code_commune, year, nom_commune
  QUALIFY row_number() OVER (PARTITION BY code_commune, year ORDER BY count(*) DESC, nom_commune NULLS LAST) = 1
),
renamed AS (
  SELECT *, row_number() OVER w = 1 OR nom_commune IS DISTINCT FROM lag(nom_commune) OVER w AS starts
  FROM named WINDOW w AS (PARTITION BY code_commune ORDER BY year)
),
versions AS (
  SELECT code_commune, nom_commune, make_date(year, 1, 1) AS valid_from,
         CAST(lead(make_date(year, 1, 1)) OVER (PARTITION BY code_commune ORDER BY year) - INTERVAL 1 DAY AS DATE) AS valid_to
  FROM renamed WHERE starts
)""",
    """
SELECT v.*, count(*) AS sales
FROM versions v JOIN cleaned c
  ON c.code_commune IS NOT DISTINCT FROM v.code_commune AND c.date_mutation BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')
GROUP BY ALL
""",
)
