"""The landing-zone manifest: which landed files are complete extracts, and which one to load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import REQUIRED_COLUMNS
from starmart.sources.csv import DAMAGED_RECORD, SOURCE_PATH, scan_csv, scan_records

# File name of a complete extract: year and département code are taken from it.
EXTRACT_NAME_PATTERN = r"^extract_([0-9]{4})_dep([0-9A-Z]{2,3})\.csv\.gz$"
# Any extract name, complete or a partial download (``.part``), for reporting.
ANY_EXTRACT_NAME_PATTERN = r"^extract_([0-9]{4})_dep([0-9A-Za-z]+)\.csv\.gz(\.part)?$"


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def header_missing_columns(header_line: Column) -> Column:
    """Required columns absent from a comma-separated header (exact names), in contract order."""
    names = F.split(header_line, ",", -1)
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(required, lambda c: ~F.array_contains(names, c))


def describe_files(manifest: DataFrame) -> DataFrame:
    """The manifest with extract tags parsed from file names and the acceptance verdict.

    A file is accepted when its name is exactly a complete extract name, it is not empty and its
    header carries all twelve required columns.
    """
    name = file_name(F.col("file_path"))
    complete = name.rlike(EXTRACT_NAME_PATTERN)
    missing = F.when(F.col("header_line").isNotNull(), header_missing_columns(F.col("header_line")))
    return manifest.withColumns(
        {
            "extract_year": F.when(complete, F.regexp_extract(name, EXTRACT_NAME_PATTERN, 1).cast("int")),
            "extract_departement": F.when(complete, F.regexp_extract(name, EXTRACT_NAME_PATTERN, 2)),
            "missing_columns": missing,
        }
    ).withColumn(
        "accepted",
        complete & (F.col("size_bytes") > 0) & F.col("missing_columns").isNotNull() & (F.size("missing_columns") == 0),
    )


def accepted_files(manifest: DataFrame) -> DataFrame:
    """Accepted files with their extract tags."""
    return describe_files(manifest).where("accepted")


def chosen_files(accepted: DataFrame) -> DataFrame:
    """Per (extract_year, extract_departement), the file to load: earliest ``modified_at``, then smallest path."""
    first = F.min(F.struct("modified_at", "file_path", "file_id")).alias("_first")
    g = accepted.groupBy("extract_year", "extract_departement").agg(first)
    return g.select(
        "extract_year",
        "extract_departement",
        F.col("_first.file_id").alias("file_id"),
        F.col("_first.file_path").alias("file_path"),
        F.col("_first.modified_at").alias("modified_at"),
    )


def files_missing_columns(manifest: DataFrame) -> DataFrame:
    """Files whose header lacks required columns, with the absent names in contract order.

    Empty files (no header) are not checked.
    """
    checked = manifest.where(F.col("header_line").isNotNull()).withColumn(
        "missing_columns", header_missing_columns(F.col("header_line"))
    )
    return checked.where(F.size("missing_columns") > 0).select("file_id", "file_path", "missing_columns")


def scan_landing_zone(spark: SparkSession, manifest: DataFrame, root: str) -> DataFrame:
    """Read every accepted extract under ``root`` by header name, tagged with its extract.

    The manifest decides which files are complete extracts (see :func:`describe_files`); only
    those are read, as headed CSV with a declared all-text schema. Each line gets the
    extract_year and extract_departement of its file name and the manifest's ``file_path``.
    The file list is manifest metadata, one row per file.
    """
    root = root.rstrip("/")
    files = accepted_files(manifest).select("file_path", "header_line", "extract_year", "extract_departement").collect()
    if not files:
        raise ValueError(f"no accepted extract in {root}")
    lines = scan_csv(spark, [(f"{root}/{f['file_path']}", f["header_line"]) for f in files], with_path=True)
    prefix = reported_prefix(lines, [f["file_path"] for f in files])
    tags = spark.createDataFrame(
        [(f["file_path"], f["extract_year"], f["extract_departement"]) for f in files],
        "file_path string, extract_year int, extract_departement string",
    )
    lines = lines.withColumn("file_path", F.expr(f"substring({SOURCE_PATH}, {len(prefix) + 1})"))
    joined = lines.join(F.broadcast(tags), "file_path", "left")
    unknown = F.raise_error(F.concat(F.lit("a scanned file is not in the manifest: "), "file_path")).cast("boolean")
    joined = joined.where(F.when(F.col("extract_year").isNotNull(), True).otherwise(unknown))
    return joined.select(*REQUIRED_COLUMNS, "extract_year", "extract_departement", "file_path")


def load_records(spark: SparkSession, manifest: DataFrame, root: str, target: str) -> DataFrame:
    """Load the accepted extracts under ``root`` into ``target``, damaged records apart from whole ones.

    Whole records go to ``damaged=false``, damaged ones with their text to ``damaged=true``, each with the
    manifest's ``file_path``; one pass over the files writes both. Returns all of them as stored.
    """
    root = root.rstrip("/")
    files = accepted_files(manifest).select("file_path", "header_line").collect()
    records = scan_records(spark, [(f"{root}/{f['file_path']}", f["header_line"]) for f in files])
    prefix = reported_prefix(records, [f["file_path"] for f in files])
    records = records.select(
        F.expr(f"substring({SOURCE_PATH}, {len(prefix) + 1})").alias("file_path"),
        *REQUIRED_COLUMNS,
        DAMAGED_RECORD,
        F.col(DAMAGED_RECORD).isNotNull().alias("damaged"),
    )
    records.write.partitionBy("damaged").parquet(target)
    return spark.read.schema(records.schema).parquet(target).drop("damaged")


def reported_prefix(scanned: DataFrame, relative_paths: list[str]) -> str:
    """The root prefix of the paths Spark reports for scanned lines (read from one line).

    Scheme and authority are spelled as Spark spells them, so stripping the prefix turns a
    reported path back into the manifest's relative path.
    """
    first = scanned.select(SOURCE_PATH).limit(1).collect()
    if not first:
        raise ValueError("the accepted extracts hold no line")
    reported = first[0][0]
    for rel in sorted(relative_paths, key=len, reverse=True):
        if reported.endswith("/" + rel):
            return reported[: len(reported) - len(rel)]
    raise ValueError(f"cannot relate {reported} to the manifest")
