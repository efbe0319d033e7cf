"""The star schema: cleaned rows, three dimensions and the sales fact; storage and SQL views."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.functions.calendar import date_key, is_weekend, iso_day_of_week
from starmart.functions.regions import default_region, distinct_region_table
from starmart.operators.cleaning import clean_transactions
from starmart.operators.keys import assign_dense_key, bounded_broadcast, lookup
from starmart.schemas import (
    FACT_PARTITION_COLUMNS,
    FACT_SCHEMA,
    OTHER_REGION,
    RESIDENTIAL_TYPES,
    TABLE_SCHEMAS,
)
from starmart.session import delete_stored, stored_once
from starmart.sources.extracts import parse_source

DIMENSIONS = ("dim_date", "dim_location", "dim_property_type")
TABLES = DIMENSIONS + ("fact_transactions",)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
SURROGATE_KEYS = ("date_sk", "location_sk", "property_type_sk")


class Warehouse:
    """The four warehouse tables over the cleaned rows, each built on first use.

    A dimension is built (and its surrogate keys assigned) only when it, the fact, or the row
    counts are first read, so a question that needs only fact attributes runs no key job.
    ``rows`` holds the row count of each dimension, used to size lookups.
    """

    def __init__(self, cleaned: DataFrame, regions: DataFrame | None = None):
        self._source = cleaned
        self._stored: tuple[DataFrame, str] | None = None
        self._regions = regions
        self._built: dict[str, tuple[DataFrame, int]] = {}

    @property
    def cleaned(self) -> DataFrame:
        """The cleaned rows as stored for this warehouse alone, by the first step that needs them more than once."""
        if self._stored is None:
            self._stored = stored_once(self._source, "cleaned")
        return self._stored[0]

    def _dimension(self, name: str) -> tuple[DataFrame, int]:
        if name not in self._built:
            if name == "dim_date":
                self._built[name] = build_dim_date(self.cleaned)
            elif name == "dim_location":
                self._built[name] = build_dim_location(self.cleaned, self._regions)
            else:
                self._built[name] = build_dim_property_type(self.cleaned)
        return self._built[name]

    @property
    def dim_date(self) -> DataFrame:
        return self._dimension("dim_date")[0]

    @property
    def dim_location(self) -> DataFrame:
        return self._dimension("dim_location")[0]

    @property
    def dim_property_type(self) -> DataFrame:
        return self._dimension("dim_property_type")[0]

    @property
    def rows(self) -> dict[str, int]:
        return {name: self.row_count(name) for name in DIMENSIONS}

    def row_count(self, name: str) -> int:
        """Row count of one dimension (building it if needed)."""
        return self._dimension(name)[1]

    @property
    def fact_transactions(self) -> DataFrame:
        """Cleaned rows keyed to the three dimensions."""
        if "fact" not in self.__dict__:
            self.__dict__["fact"] = key_facts(self.cleaned, self.dim_date, self.dim_location, self.dim_property_type, self.rows)
        return self.__dict__["fact"]

    @property
    def fact_attributes(self) -> DataFrame:
        """The fact's non-key columns, read straight from the cleaned rows.

        The fact holds exactly one row per cleaned row and copies these columns unchanged, so
        questions that use no surrogate key run on this projection without building dimensions.
        """
        rows = self._stored[0] if self._stored else self._source
        return rows.select(*[c for c in FACT_COLUMNS if c not in SURROGATE_KEYS])

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def release(self) -> None:
        """Delete the stored cleaned rows once every consumer has run; other warehouses keep theirs."""
        if self._stored:
            delete_stored(self._source.sparkSession, self._stored[1])
            self._stored = None


def date_bounds(cleaned: DataFrame) -> DataFrame:
    """One row: earliest and latest non-NULL sale date, and how many cleaned rows have a date."""
    d = F.col("date_mutation")
    return cleaned.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"), F.count(d).alias("dated_rows"))


def calendar(days: DataFrame) -> DataFrame:
    """Calendar attributes of a ``full_date`` column, in dimension column order."""
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_sk"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.month(d).cast("tinyint").alias("month"),
        F.dayofmonth(d).cast("tinyint").alias("day_of_month"),
        iso_day_of_week(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def build_dim_date(cleaned: DataFrame) -> tuple[DataFrame, int]:
    """Every day from the first to the last cleaned sale date, both included; empty if none is dated.

    Only the two bounds leave the aggregate (one small job). The days are then generated by a
    distributed ``range`` over the span, so the table grows with the span of dates, not with
    the number of sales, and no single task produces it. Returns (table, number of days).
    """
    spark = cleaned.sparkSession
    lo, hi, _ = date_bounds(cleaned).collect()[0]
    n = 0 if lo is None else (hi - lo).days + 1
    days = spark.range(n).select(F.date_add(F.lit(lo).cast("date"), F.col("id").cast("int")).alias("full_date"))
    return calendar(days), n


def location_members(cleaned: DataFrame) -> DataFrame:
    """One row per (code_commune, code_postal) with the spelling the dimension keeps.

    The kept (nom_commune, code_departement) is the smallest pair, name first, NULL lowest.
    """
    pair = F.struct(
        F.col("nom_commune").isNotNull().alias("_name_known"),
        F.col("nom_commune").alias("nom_commune"),
        F.col("code_departement").isNotNull().alias("_dep_known"),
        F.col("code_departement").alias("code_departement"),
    )
    return cleaned.groupBy("code_commune", "code_postal").agg(F.min(pair).alias("_kept")).select(
        "code_commune", "code_postal", "_kept.nom_commune", "_kept.code_departement"
    )


def with_region(members: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Add ``region`` from the built-in lookup, or from a caller's (code_departement, region_name) table."""
    if regions is None:
        return members.withColumn("region", default_region(F.col("code_departement")))
    lookup_table, _ = bounded_broadcast(distinct_region_table(regions))
    joined = members.join(lookup_table, "code_departement", "left")
    region = F.when(F.col("code_departement").isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("region_name"), F.lit(OTHER_REGION))
    )
    return joined.withColumn("region", region).drop("region_name")


def build_dim_location(cleaned: DataFrame, regions: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Location members keyed 1..N by (code_commune, code_postal), NULL first; returns (table, N)."""
    members = with_region(location_members(cleaned), regions).select(
        "code_commune", "code_postal", "nom_commune", "code_departement", "region"
    )
    return assign_dense_key(members, ("code_commune", "code_postal"), "location_sk")


def property_type_members(cleaned: DataFrame) -> DataFrame:
    """Distinct non-NULL premises labels, and whether they are residential."""
    labels = cleaned.select("type_local").where(F.col("type_local").isNotNull()).distinct()
    return labels.withColumn("is_residential", F.col("type_local").isin(*RESIDENTIAL_TYPES))


def build_dim_property_type(cleaned: DataFrame) -> tuple[DataFrame, int]:
    """Distinct non-NULL premises labels keyed 1..N in code point order; returns (table, N)."""
    return assign_dense_key(property_type_members(cleaned), ("type_local",), "property_type_sk")


def key_facts(
    cleaned: DataFrame,
    dim_date: DataFrame,
    dim_location: DataFrame,
    dim_property_type: DataFrame,
    rows: dict[str, int],
) -> DataFrame:
    """Swap natural keys for surrogate keys by plain equality; unmatched rows stay with NULL keys.

    Each dimension has one member per natural key, so a lookup never adds or drops facts. The
    dimensions are broadcast when their known size allows, so the facts are not shuffled.
    """
    dates = dim_date.select(F.col("full_date").alias("date_mutation"), "date_sk")
    locations = dim_location.select("code_commune", "code_postal", "location_sk")
    kinds = dim_property_type.select("type_local", "property_type_sk")
    fact = lookup(cleaned, dates, ["date_mutation"], rows.get("dim_date", 0))
    fact = lookup(fact, locations, ["code_commune", "code_postal"], rows.get("dim_location", 0))
    fact = lookup(fact, kinds, ["type_local"], rows.get("dim_property_type", 0))
    return fact.select(*FACT_COLUMNS)


def build_warehouse(parsed: DataFrame, regions: DataFrame | None = None) -> Warehouse:
    """Clean parsed source rows and model them as three dimensions and a fact.

    The cleaned rows feed four consumers, so they are stored once (one dedupe shuffle); each
    dimension is a small aggregate of them, and the fact is a broadcast lookup that keeps the
    cleaned rows' partitioning. Questions that read them once do so without a copy.
    """
    return Warehouse(clean_transactions(parsed), regions)


def build_warehouse_from_lines(lines: DataFrame, regions: DataFrame | None = None) -> Warehouse:
    """Warehouse from raw extract lines (the twelve source columns as text, others ignored)."""
    return build_warehouse(parse_source(lines), regions)


def write_dimension(df: DataFrame, path: str) -> None:
    """Write one dimension as a single zstd Parquet file, replacing what was there."""
    df.repartition(1).write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_fact(fact: DataFrame, path: str, replace: str = "all") -> None:
    """Write the fact as zstd Parquet partitioned by year and code_departement.

    ``replace="all"`` replaces the whole stored fact; ``replace="partitions"`` replaces only the
    partitions present in ``fact`` and keeps the others. Rows with a NULL year or département go
    to their own partition. The ``rebalance`` hint lets adaptive execution split a large
    partition over several tasks and merge small ones, instead of one task per partition.
    """
    mode = {"all": "static", "partitions": "dynamic"}[replace]
    (
        fact.hint("rebalance", *FACT_PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("compression", "zstd")
        .partitionBy(*FACT_PARTITION_COLUMNS)
        .parquet(path)
    )


def write_warehouse(wh: Warehouse, root: str, fact_replace: str = "all") -> dict[str, str]:
    """Store the three dimensions and the fact under ``root``; returns the path of each table."""
    root = root.rstrip("/")
    paths = {name: f"{root}/{name}" for name in TABLES}
    for name in DIMENSIONS:
        write_dimension(getattr(wh, name), paths[name])
    write_fact(wh.fact_transactions, paths["fact_transactions"], replace=fact_replace)
    return paths


def read_stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored warehouse table with its declared schema (partition values never inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}")


def read_stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact, partition columns restored with their declared types."""
    return read_stored_table(spark, root, "fact_transactions").select(*FACT_COLUMNS)


def stored_files(spark: SparkSession, root: str, name: str) -> list[str]:
    """Data files of a stored table; empty when the table was never written."""
    try:
        return read_stored_table(spark, root, name).inputFiles()
    except AnalysisException:
        return []


def stored_codecs(files: DataFrame) -> DataFrame:
    """The compression in each Parquet file of a ``binaryFile`` scan: ``path`` and ``codec``.

    A file without rows has no compressed column; Spark then still names the codec in the file's name.
    """

    def inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codecs = []
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                footer = pq.read_metadata(pa.BufferReader(content.as_buffer()))
                found = {footer.row_group(g).column(c).compression.lower() for g in range(footer.num_row_groups) for c in range(footer.num_columns)}
                codecs.append(",".join(sorted(found)) or path.removesuffix(".parquet").rsplit(".", 1)[-1])
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(codecs, pa.string())], names=["path", "codec"])

    return files.select("path", "content").mapInArrow(inspect, "path string, codec string")


def dimension_roundtrip(wh: Warehouse, root: str) -> DataFrame:
    """Store the dimensions under ``root`` and compare what is read back with what was built, one row each.

    Repeated rows count, and NULL equals NULL. A dimension has few members, so its files are read whole.
    """
    spark = wh.dim_date.sparkSession
    out = []
    for name in DIMENSIONS:
        built = getattr(wh, name)
        path = f"{root.rstrip('/')}/{name}"
        write_dimension(built, path)
        stored = read_stored_table(spark, root, name)
        files = stored_codecs(spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path))
        found = files.agg(F.count("*").alias("files"), F.array_join(F.sort_array(F.collect_set("codec")), ",").alias("codec"))
        counts = (
            stored.agg(F.count("*").alias("row_count")),
            built.exceptAll(stored).agg(F.count("*").alias("missing_rows")),
            stored.exceptAll(built).agg(F.count("*").alias("extra_rows")),
        )
        row = found.select(F.lit(name).alias("table_name"), "*")
        for count in counts:
            row = row.crossJoin(count)  # one row each
        out.append(row)
    return out[0].unionAll(out[1]).unionAll(out[2])


def read_stored_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every stored table that has data files, by name."""
    return {name: read_stored_table(spark, root, name) for name in TABLES if stored_files(spark, root, name)}


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register a temporary view per stored table under its name; returns the names registered.

    The fact view gains ``departement``, an alias of ``code_departement``, so older queries
    written against that name still run (and a filter on it still prunes partitions).
    """
    names = []
    for name, df in read_stored_warehouse(spark, root).items():
        if name == "fact_transactions":
            df = df.withColumn("departement", F.col("code_departement"))
        df.createOrReplaceTempView(name)
        names.append(name)
    if not names:
        raise RuntimeError(f"no warehouse table found under {root}")
    return names


def row_counts(tables: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """One row per table: its name and row count, computed in a single job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_column), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four stored tables as read back; 0 for a fact without rows."""
    return row_counts({name: read_stored_table(spark, root, name) for name in TABLES})


def clean_extract_files(spark: SparkSession, paths: list[str], strict: bool = False) -> DataFrame:
    """Scan headed CSV extracts (plain or gzip; headers read from the files) and clean them."""
    from starmart.sources.csv import scan_csv_paths

    return clean_transactions(parse_source(scan_csv_paths(spark, paths), strict=strict))


def build_warehouse_from_files(spark: SparkSession, paths: list[str], regions: DataFrame | None = None) -> Warehouse:
    """Warehouse straight from headed CSV extract files."""
    from starmart.sources.csv import scan_csv_paths

    return build_warehouse(parse_source(scan_csv_paths(spark, paths)), regions)
