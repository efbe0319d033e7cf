"""Column contracts, declared schemas and lookup values of the property-sale warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve source columns every extract must carry, in contract order.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "id_mutation",
    "date_mutation",
    "numero_disposition",
    "nature_mutation",
    "valeur_fonciere",
    "code_postal",
    "code_commune",
    "nom_commune",
    "code_departement",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
)

# Columns typed as 32-bit integers and as doubles; every other source column stays text.
INTEGER_COLUMNS: tuple[str, ...] = ("numero_disposition", "nombre_pieces_principales")
DOUBLE_COLUMNS: tuple[str, ...] = ("valeur_fonciere", "surface_reelle_bati")

# Premises labels that count as residential (exact, case-sensitive).
RESIDENTIAL_TYPES: tuple[str, ...] = ("Maison", "Appartement")

# Built-in département-to-region lookup: region name, then its département codes.
# Codes outside this list map to OTHER_REGION; callers can supply a full table instead.
DEFAULT_REGIONS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Île-de-France", ("75", "77", "78", "91", "92", "93", "94", "95")),
    ("Provence-Alpes-Côte d'Azur", ("04", "05", "06", "13", "83", "84")),
    ("Occitanie", ("11", "30", "31", "34")),
    ("Nouvelle-Aquitaine", ("33",)),
    ("Pays de la Loire", ("44",)),
    ("Hauts-de-France", ("59", "62")),
    ("Grand Est", ("67", "68")),
    ("Bretagne", ("22", "29", "35", "56")),
    ("Auvergne-Rhône-Alpes", ("38", "42", "63", "69")),
)
OTHER_REGION = "Other"

# The natural key of a cleaned sale row: one row per disposition of a mutation.
DISPOSITION_KEY: tuple[str, ...] = ("id_mutation", "numero_disposition")

# Fact partitioning on storage.
FACT_PARTITION_COLUMNS: tuple[str, ...] = ("year", "code_departement")


def text_schema(columns) -> T.StructType:
    """All-text schema over ``columns`` in the given order (how CSV cells are first read)."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_SOURCE_SCHEMA = text_schema(REQUIRED_COLUMNS)

TYPED_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.IntegerType() if c in INTEGER_COLUMNS else T.DoubleType() if c in DOUBLE_COLUMNS else T.StringType(),
            True,
        )
        for c in REQUIRED_COLUMNS
    ]
)

PARSED_SOURCE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DateType(), True) if f.name == "date_mutation" else f for f in TYPED_SOURCE_SCHEMA.fields]
)

CLEANED_SCHEMA = T.StructType(
    PARSED_SOURCE_SCHEMA.fields
    + [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.ByteType(), True),
        T.StructField("prix_m2", T.LongType(), True),
    ]
)

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_sk", T.IntegerType(), True),
        T.StructField("full_date", T.DateType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("quarter", T.ByteType(), True),
        T.StructField("month", T.ByteType(), True),
        T.StructField("day_of_month", T.ByteType(), True),
        T.StructField("day_of_week", T.ByteType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
    ]
)

DIM_LOCATION_SCHEMA = T.StructType(
    [T.StructField("location_sk", T.LongType(), True)]
    + [
        T.StructField(c, T.StringType(), True)
        for c in ("code_commune", "code_postal", "nom_commune", "code_departement", "region")
    ]
)

DIM_PROPERTY_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("property_type_sk", T.LongType(), True),
        T.StructField("type_local", T.StringType(), True),
        T.StructField("is_residential", T.BooleanType(), True),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id_mutation", T.StringType(), True),
        T.StructField("numero_disposition", T.IntegerType(), True),
        T.StructField("date_sk", T.IntegerType(), True),
        T.StructField("location_sk", T.LongType(), True),
        T.StructField("property_type_sk", T.LongType(), True),
        T.StructField("nature_mutation", T.StringType(), True),
        T.StructField("valeur_fonciere", T.DoubleType(), True),
        T.StructField("surface_reelle_bati", T.DoubleType(), True),
        T.StructField("nombre_pieces_principales", T.IntegerType(), True),
        T.StructField("prix_m2", T.LongType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("code_departement", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_property_type": DIM_PROPERTY_TYPE_SCHEMA,
    "fact_transactions": FACT_SCHEMA,
}

# The landing-zone manifest: one row per landed file.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_path", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("modified_at", T.TimestampNTZType(), True),
        T.StructField("header_line", T.StringType(), True),
    ]
)

# Lines of the raw (ingested) table: the twelve columns as text plus the extract tags.
RAW_TABLE_SCHEMA = T.StructType(
    RAW_SOURCE_SCHEMA.fields
    + [
        T.StructField("extract_year", T.IntegerType(), True),
        T.StructField("extract_departement", T.StringType(), True),
        T.StructField("file_path", T.StringType(), True),
    ]
)
RAW_TABLE_PARTITION_COLUMNS: tuple[str, ...] = ("extract_year", "extract_departement")
