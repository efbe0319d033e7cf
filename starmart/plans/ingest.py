"""Landing zone to raw table: once per (year, département) extract, restartable; then to the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.functions.parsing import lenient_date
from starmart.operators.cleaning import clean_transactions
from starmart.operators.keys import bounded_broadcast
from starmart.plans.warehouse import (
    build_warehouse_from_lines,
    key_facts,
    read_stored_fact,
    read_stored_table,
    stored_row_counts,
    write_fact,
    write_warehouse,
)
from starmart.schemas import FACT_PARTITION_COLUMNS, RAW_TABLE_PARTITION_COLUMNS, RAW_TABLE_SCHEMA, REQUIRED_COLUMNS
from starmart.session import delete_stored, stored_once
from starmart.sources.extracts import parse_source
from starmart.sources.landing import (
    ANY_EXTRACT_NAME_PATTERN,
    accepted_files,
    chosen_files,
    describe_files,
    file_name,
)

RAW_COLUMNS = tuple(f.name for f in RAW_TABLE_SCHEMA.fields)
_PAIR = list(RAW_TABLE_PARTITION_COLUMNS)
LEDGER_SCHEMA = "extract_year int, extract_departement string, file_path string"


def tag_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the given files, with the twelve source columns as text and the files' extract tags.

    ``files`` (extract_year, extract_departement, file_id, file_path) is metadata, one row per
    file; it is broadcast after a size check, so the lines are filtered without a shuffle.
    """
    tags, _ = bounded_broadcast(files.select("file_id", *_PAIR, "file_path"))
    joined = lines.join(tags, "file_id", "inner")
    return joined.select(*[F.col(c).cast("string").alias(c) for c in REQUIRED_COLUMNS], *_PAIR, "file_path")


def landing_lines(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of every accepted file in the landing zone, tagged with the extract of their file."""
    return tag_lines(accepted_files(manifest), lines)


def ledger_path(raw_path: str) -> str:
    """Where the raw table's ledger of loaded extracts lies: beside the table."""
    return f"{raw_path.rstrip('/')}-loaded"


def files_to_load(spark: SparkSession, manifest: DataFrame, raw_path: str) -> DataFrame:
    """Per extract pair, the file to load now: its earliest accepted file, unless the ledger has the pair."""
    chosen = chosen_files(accepted_files(manifest))
    try:
        loaded = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path(raw_path))
    except AnalysisException:  # nothing has been loaded yet
        return chosen
    return chosen.join(loaded.select(*_PAIR).distinct(), _PAIR, "left_anti")


def ingest(spark: SparkSession, manifest: DataFrame, lines: DataFrame, raw_path: str) -> int:
    """Append the lines of newly landed extracts to the raw table; returns how many files were loaded.

    Each (extract_year, extract_departement) is loaded once, from its earliest accepted file, also
    if that file holds no lines. A ledger records the files after their lines are written, so a run
    that stopped half-way is repeated for the pairs that the ledger lacks: dynamic partition
    overwrite replaces whatever it had written.
    """
    todo = files_to_load(spark, manifest, raw_path).checkpoint(eager=True)
    count = todo.count()
    if not count:
        return 0
    (
        tag_lines(todo, lines)
        .hint("rebalance", *_PAIR)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*_PAIR)
        .parquet(raw_path)
    )
    todo.select(*_PAIR, "file_path").coalesce(1).write.mode("append").parquet(ledger_path(raw_path))
    return count


def read_raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table with its declared schema, in contract column order."""
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(raw_path).select(*RAW_COLUMNS)


def ingest_report(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (year, département) extract: files landed, files accepted, the file loaded and its line count."""
    name = file_name(F.col("file_path"))
    files = describe_files(manifest).where(name.rlike(ANY_EXTRACT_NAME_PATTERN)).withColumns(
        {
            "r_year": F.regexp_extract(name, ANY_EXTRACT_NAME_PATTERN, 1).cast("int"),
            "r_dep": F.regexp_extract(name, ANY_EXTRACT_NAME_PATTERN, 2),
        }
    )
    per_pair = files.groupBy("r_year", "r_dep").agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(F.col("accepted"), 1)).alias("accepted")
    )
    chosen = chosen_files(files.where("accepted")).select(
        F.col("extract_year").alias("r_year"), F.col("extract_departement").alias("r_dep"), "file_id", "file_path"
    )
    chosen_ids, _ = bounded_broadcast(chosen.select("file_id"))
    counts = lines.join(chosen_ids, "file_id", "left_semi").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("loaded_lines")
    )
    loaded = chosen.join(counts, "file_id", "left")
    out = per_pair.join(loaded, ["r_year", "r_dep"], "left")
    return out.select(
        F.col("r_year").alias("extract_year"),
        F.col("r_dep").alias("extract_departement"),
        "files",
        "accepted",
        F.col("file_path").alias("loaded_file"),
        F.when(F.col("file_id").isNull(), F.lit(0)).otherwise(F.coalesce("loaded_lines", F.lit(0))).cast("long").alias("loaded_lines"),
        (F.col("files") - F.when(F.col("file_id").isNotNull(), 1).otherwise(0)).cast("long").alias("ignored"),
    )


def late_registrations(scanned: DataFrame) -> DataFrame:
    """Per extract: lines dated before, after the extract's year, or without a usable date."""
    d = lenient_date(F.col("date_mutation"))
    y = F.year(d)
    return scanned.groupBy(*_PAIR).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(y < F.col("extract_year"), 1)).alias("late_lines"),
        F.count(F.when(y > F.col("extract_year"), 1)).alias("ahead_lines"),
        F.count(F.when(d.isNull(), 1)).alias("undated_lines"),
    )


def landing_to_warehouse(spark: SparkSession, manifest: DataFrame, lines: DataFrame, raw_path: str, root: str) -> DataFrame:
    """Ingest the landing zone once per extract, then build and store the warehouse from the raw table."""
    ingest(spark, manifest, lines, raw_path)
    wh = build_warehouse_from_lines(read_raw_table(spark, raw_path))
    write_warehouse(wh, root)
    wh.release()
    return stored_row_counts(spark, root)


def refresh_fact_partitions(spark: SparkSession, new_lines: DataFrame, root: str) -> DataFrame:
    """Clean newly ingested lines alone, key them against the stored dimensions, and replace only
    the stored fact partitions they touch. The dimensions are read, never rewritten; natural keys
    missing from them give NULL surrogate keys. Returns the replaced (year, code_departement).
    """
    dims = {n: read_stored_table(spark, root, n) for n in ("dim_date", "dim_location", "dim_property_type")}
    rows = {n: df.count() for n, df in dims.items()}
    cleaned, copy = stored_once(clean_transactions(parse_source(new_lines)), "refresh")
    facts = key_facts(cleaned, dims["dim_date"], dims["dim_location"], dims["dim_property_type"], rows)
    write_fact(facts, f"{root.rstrip('/')}/fact_transactions", replace="partitions")
    touched = cleaned.select(*FACT_PARTITION_COLUMNS).distinct().checkpoint(eager=True)
    delete_stored(spark, copy)
    return touched


def split_by_landing(spark: SparkSession, manifest: DataFrame, raw_path: str, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Raw lines of the extracts landed before ``cutoff``, and those of the extracts landed since.

    The ledger tells which file each extract came from. Lines are selected by the raw table's
    partition columns, so each half reads only its own partitions.
    """
    landed = manifest.groupBy("file_path").agg(F.min("modified_at").alias("modified_at"))
    loaded = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path(raw_path)).join(landed, "file_path", "left")
    extracts = loaded.select(*_PAIR, F.coalesce("modified_at", F.lit(cutoff)).alias("landed_at")).checkpoint(eager=True)
    halves = []
    for half in (F.col("landed_at") < F.lit(cutoff), F.col("landed_at") >= F.lit(cutoff)):
        pairs, _ = bounded_broadcast(extracts.where(half))
        halves.append(read_raw_table(spark, raw_path).join(pairs, _PAIR, "left_semi"))
    return halves[0], halves[1]


def store_earlier_extracts(
    spark: SparkSession, manifest: DataFrame, lines: DataFrame, raw_path: str, root: str, cutoff: dt.datetime
) -> DataFrame:
    """Ingest everything, store the warehouse of the extracts landed before ``cutoff``; returns the later lines."""
    ingest(spark, manifest, lines, raw_path)
    old, new = split_by_landing(spark, manifest, raw_path, cutoff)
    wh = build_warehouse_from_lines(old)
    write_warehouse(wh, root)
    wh.release()
    return new


def fact_partition_refresh(
    spark: SparkSession,
    manifest: DataFrame,
    lines: DataFrame,
    raw_path: str,
    root: str,
    cutoff: dt.datetime = dt.datetime(2024, 1, 1),
) -> DataFrame:
    """Build and store the warehouse from extracts landed before ``cutoff``, then refresh only the
    fact partitions touched by the extracts landed since; returns the stored fact afterwards."""
    new = store_earlier_extracts(spark, manifest, lines, raw_path, root, cutoff)
    refresh_fact_partitions(spark, new, root)
    return read_stored_fact(spark, root)


def fact_partition_refresh_changes(
    spark: SparkSession,
    manifest: DataFrame,
    lines: DataFrame,
    raw_path: str,
    root: str,
    cutoff: dt.datetime = dt.datetime(2024, 1, 1),
) -> DataFrame:
    """Run :func:`fact_partition_refresh` and report, per stored fact partition, its rows before and
    after and whether it was replaced. A replaced partition holds new facts only, so it can shrink."""
    new = store_earlier_extracts(spark, manifest, lines, raw_path, root, cutoff)
    one, none = F.lit(1), F.lit(0)
    before = read_stored_fact(spark, root).groupBy(*FACT_PARTITION_COLUMNS).agg(F.count(one).alias("rows_before")).checkpoint(eager=True)
    touched = refresh_fact_partitions(spark, new, root)
    after = read_stored_fact(spark, root).groupBy(*FACT_PARTITION_COLUMNS).agg(F.count(one).alias("rows_after"))
    states = (
        before.withColumns({"rows_after": none, "replaced": F.lit(False)})
        .unionByName(after.withColumns({"rows_before": none, "replaced": F.lit(False)}))
        .unionByName(touched.withColumns({"rows_before": none, "rows_after": none, "replaced": F.lit(True)}))
    )
    return states.groupBy(*FACT_PARTITION_COLUMNS).agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"), F.bool_or("replaced").alias("replaced")
    )


def edition_revisions(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """What each later delivery of a loaded extract would change: mutations added, removed, changed, unchanged.

    The ingest keeps an extract's first accepted file, so corrections in later ones are lost; this
    shows how many. A mutation is unchanged when both files hold the same set of lines for it.
    """
    accepted = accepted_files(manifest)
    loaded = chosen_files(accepted).select(*_PAIR, F.col("file_id").alias("loaded_file_id"))
    later = accepted.join(loaded, _PAIR).where(F.col("file_id") != F.col("loaded_file_id")).select("file_id", *_PAIR, "loaded_file_id")
    compared = later.select("file_id", "loaded_file_id").union(later.select("loaded_file_id", "loaded_file_id")).distinct()
    compared, _ = bounded_broadcast(compared)
    # With its length before it, no cell can pass for two.
    text = F.concat(*[F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in REQUIRED_COLUMNS])
    # Lines travel once, as two hashes, to where all deliveries of their mutation meet.
    mutation = ["loaded_file_id", "id_mutation"]
    hashes = [F.xxhash64(text).alias("hash"), F.xxhash64(F.lit(1), text).alias("other_hash")]
    held = lines.join(compared, "file_id").select(*mutation, "file_id", *hashes).repartition(*mutation).distinct()
    line_set = F.struct(F.count(F.lit(1)), F.bit_xor("hash"), F.bit_xor("other_hash")).alias("lines")
    held = held.groupBy(*mutation, "file_id").agg(line_set)
    own = F.when((F.col("file_id") == F.col("loaded_file_id")) & F.col("id_mutation").isNotNull(), F.col("lines"))
    held = held.withColumn("loaded_lines", F.max(own).over(Window.partitionBy(*mutation)))
    counts = held.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("mutations"), F.count("loaded_lines").alias("kept"), F.count_if(F.col("lines") == F.col("loaded_lines")).alias("unchanged")
    )
    counts = compared.join(counts, "file_id", "left").na.fill(0, ["mutations", "kept", "unchanged"])
    total = F.max(F.when(F.col("file_id") == F.col("loaded_file_id"), F.col("mutations"))).over(Window.partitionBy("loaded_file_id"))
    out = later.join(counts.withColumn("total", total).drop("loaded_file_id"), "file_id")
    return out.select(
        "file_id",
        *_PAIR,
        "loaded_file_id",
        (F.col("mutations") - F.col("kept")).alias("added"),
        (F.col("total") - F.col("kept")).alias("removed"),
        (F.col("kept") - F.col("unchanged")).alias("changed"),
        "unchanged",
    )
