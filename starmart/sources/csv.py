"""Headed CSV extracts (plain or gzip) read into the twelve-column source contract by header name."""

from __future__ import annotations

import csv
from collections import Counter, defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import REQUIRED_COLUMNS, text_schema
from starmart.sources.extracts import MissingColumnsError, missing_columns

SOURCE_PATH = "source_path"
DAMAGED_RECORD = "damaged_record"
HEADERS_AT_ONCE = 8
HEADER_BUFFER = 4096


def csv_reader(spark: SparkSession, width: int, line_breaks: bool = False, extra: tuple[str, ...] = ()):
    """Reader for headed files of ``width`` columns, named by their position (see :func:`cell_name`): all text, never inferred.

    Empty cells read as NULL, doubled quotes inside quoted fields are unescaped, gzip is picked from the
    file extension. All cells are parsed even if few are asked for, since only that shows records that
    are too short or too long. With ``line_breaks`` quoted cells may hold line feeds; each file is then read by one task.
    """
    reader = (
        spark.read.schema(text_schema([*map(cell_name, range(width)), *extra]))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("columnPruning", False)
    )
    return reader.option("multiLine", True).option("lineSep", "\n") if line_breaks else reader


def cell_name(position: int) -> str:
    return f"cell_{position}"


def checked_layouts(spark: SparkSession, files: Iterable[tuple[str, str]]) -> dict[int, dict[str, str]]:
    """Per number of columns, the header line of each path, from (path, header line) pairs.

    A layout that lacks required columns or repeats one fails, and so does a file whose own header is another
    (in upper or lower case), since its columns would be read as others.
    """
    listed = dict(files)
    if not listed:
        raise ValueError("no file to scan")
    users = Counter(listed.values())
    for path, header in {h: (p, h) for p, h in reversed(listed.items())}.values():
        cols = header.split(",")
        missing = missing_columns(cols)
        if missing:
            raise MissingColumnsError(missing, where=f"{path} (and {users[header] - 1} more with its header)")
        if len({c.lower() for c in cols}) < len(cols):
            raise ValueError(f"the header of {path} repeats a column")
    groups: dict[int, dict[str, str]] = defaultdict(dict)
    for (path, header), own in zip(listed.items(), read_headers(spark, [*listed]), strict=True):
        if own and [c.lower() for c in next(csv.reader([own]))] != header.lower().split(","):
            raise ValueError(f"the CSV header of {path} is not the expected one: {own}")
        groups[header.count(",") + 1][path] = header
    return groups


def bound_by_name(spark: SparkSession, scanned: DataFrame, headers: dict[str, str], width: int) -> DataFrame:
    """``scanned`` with the required columns, each taken from where the header of the row's file has it.

    The places are looked up by file, so the plan stays as small for a thousand layouts as for one.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    places: dict[str, list[int]] = {}
    for path, header in headers.items():
        at, cols = path_of(path), header.split(",")
        own = [cols.index(c) for c in REQUIRED_COLUMNS]
        if places.setdefault(at.getFileSystem(conf).makeQualified(at).toUri().getRawPath(), own) != own:
            raise ValueError(f"two files of different layout have the path {path}")
    lookup = spark.createDataFrame([*places.items()], "_file string, _places array<int>")
    cells = F.array(*map(cell_name, range(width)))
    rows = scanned.withColumn("_file", F.parse_url("_metadata.file_path", F.lit("PATH"))).withColumn(SOURCE_PATH, source_path())
    rows = rows.join(F.broadcast(lookup), "_file", "left")
    unknown = F.raise_error(F.concat(F.lit("a scanned file is not listed: "), "_file")).cast("boolean")
    rows = rows.where(F.when(F.col("_places").isNotNull(), True).otherwise(unknown))
    return rows.withColumns({c: F.get(cells, F.col("_places")[i]) for i, c in enumerate(REQUIRED_COLUMNS)})


def source_path() -> Column:
    """The path of the file that a scanned row comes from, as Spark spells it."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias(SOURCE_PATH)


def scan_csv(spark: SparkSession, files: Iterable[tuple[str, str]], with_path: bool = False, line_breaks: bool = False) -> DataFrame:
    """Scan headed CSV files into the twelve required columns as text, binding columns by name.

    ``files`` lists (path, header line) pairs; files with the same number of columns are read by one
    reader, whatever their order. Column order and extra columns do not matter. A layout lacking required
    columns fails the scan, naming them; so does a file with another header than listed.
    A record with more or fewer cells than its header fails the job; so does a quoted line break, unless
    ``line_breaks`` is set. :func:`scan_records` sets damaged records aside instead.
    With ``with_path`` the result carries each line's file as ``source_path``.
    """
    out = [*REQUIRED_COLUMNS] + ([SOURCE_PATH] if with_path else [])
    frames = []
    for width, headers in checked_layouts(spark, files).items():
        scanned = csv_reader(spark, width, line_breaks).option("mode", "FAILFAST").csv([*headers])
        frames.append(bound_by_name(spark, scanned, headers, width).select(*out))
    return reduce(DataFrame.unionByName, frames)


def scan_records(spark: SparkSession, files: Iterable[tuple[str, str]]) -> DataFrame:
    """Scan headed CSV files that may be damaged: one row per record, whole or not, with its ``source_path``.

    A record ends at a line feed outside quotes. It is whole if it has as many cells as the header; else the
    required columns are NULL and ``damaged_record`` holds its text as written. Lines without any
    character are no records. Spark can't read ``damaged_record`` alone: store the result, then ask.
    """
    whole = F.col(DAMAGED_RECORD).isNull()
    out = [F.when(whole, F.col(c)).alias(c) for c in REQUIRED_COLUMNS] + [F.col(DAMAGED_RECORD), F.col(SOURCE_PATH)]
    frames = []
    for width, headers in checked_layouts(spark, files).items():
        reader = csv_reader(spark, width, line_breaks=True, extra=(DAMAGED_RECORD,))
        scanned = reader.option("columnNameOfCorruptRecord", DAMAGED_RECORD).csv([*headers])
        frames.append(bound_by_name(spark, scanned, headers, width).select(*out))
    return reduce(DataFrame.unionByName, frames)


def read_headers(spark: SparkSession, paths: list[str]) -> list[str]:
    """Header line of each CSV file, plain or compressed; an empty file has an empty one.

    Only the start of each file is read, by threads that share the session's file system client: a Spark job
    would have to read the files whole, or be one job per file. Buffers are small, since each file needs several.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    small = jvm.org.apache.hadoop.conf.Configuration(conf)
    small.setInt("io.file.buffer.size", HEADER_BUFFER)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(small)

    def first_line(path: str) -> str:
        at = jvm.org.apache.hadoop.fs.Path(path)
        data = at.getFileSystem(conf).open(at, HEADER_BUFFER)
        try:
            codec = codecs.getCodec(at)
            data = codec.createInputStream(data) if codec else data
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(data, "UTF-8"))
            line = lines.readLine()
            while line is not None and not line.strip():  # Spark skips them too
                line = lines.readLine()
            return (line or "").removeprefix("\ufeff")
        finally:
            data.close()  # the outer stream: it also gives its decompressor, which has memory outside the heap, back to the pool

    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        return list(pool.map(first_line, paths))


def scan_csv_paths(spark: SparkSession, paths: Iterable[str], line_breaks: bool = False) -> DataFrame:
    """:func:`scan_csv` over files without a manifest: each file's header is read first."""
    paths = list(paths)
    return scan_csv(spark, zip(paths, read_headers(spark, paths), strict=True), line_breaks=line_breaks)
