"""Readers for the tables a caller keeps as Parquet (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import REQUIRED_COLUMNS
from starmart.sources.extracts import MissingColumnsError

FOOTERS_AT_ONCE = 32


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def require_columns(table: DataFrame) -> DataFrame:
    """``table``, a plain scan of Parquet files, after a look at every file's footer for the required columns.

    Spark takes a table's schema from one file and reads a column that another file lacks as NULL, which
    would pass for missing values. Such a file fails the job instead, by name. Only footers are read.
    """
    spark = table.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def absent(uri: str) -> list[str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            stored = reader.getFileMetaData().getSchema()
            return [c for c in REQUIRED_COLUMNS if not stored.containsField(c)]
        finally:
            reader.close()

    files = table.inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for uri, missing in zip(files, pool.map(absent, files), strict=True):
            if missing:
                raise MissingColumnsError(missing, where=uri)
    return table


def read_mutation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed extract lines: every source column as text, plus the ``file_id`` of their file."""
    return require_columns(read_table(spark, tables_dir, "mutation_lines"))


def read_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the landing zone: one row per landed file."""
    return read_table(spark, tables_dir, "extract_files")


def read_dept_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller-supplied département-to-region lookup."""
    return read_table(spark, tables_dir, "dept_regions")
