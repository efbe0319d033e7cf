"""Changing a stored warehouse in place: keys that are stored stay, and only partitions with changed facts are rewritten.

A sale can be spread over several extracts, and cleaning picks one of all its lines. So the unit of
change is the mutation: every mutation that a delivery touches is cleaned again from all its current
lines, and its facts replace those stored before.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cleaning import clean_transactions
from starmart.operators.keys import assign_dense_key
from starmart.plans.ingest import ingest, read_raw_table, store_earlier_extracts, tag_lines
from starmart.plans.warehouse import (
    build_warehouse_from_lines,
    calendar,
    date_bounds,
    key_facts,
    location_members,
    property_type_members,
    read_stored_fact,
    read_stored_table,
    with_region,
    write_fact,
    write_warehouse,
)
from starmart.schemas import FACT_PARTITION_COLUMNS
from starmart.session import delete_stored, stored_once
from starmart.sources.extracts import parse_source
from starmart.sources.landing import accepted_files, chosen_files


def append_members(spark: SparkSession, root: str, name: str, key: str, members: DataFrame, natural: tuple[str, ...]) -> int:
    """Add the ``members`` that the stored dimension lacks, numbered after its highest key; returns how many.

    They go to a file of their own, so a run that stops half-way leaves the stored members as they were.
    """
    stored = read_stored_table(spark, root, name)
    known = stored.select(*[F.col(c).alias(f"known_{c}") for c in natural])
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in natural))
    new, count = assign_dense_key(members.join(known, same, "left_anti"), natural, key)
    if count:
        highest = stored.agg(F.max(key)).first()[0] or 0
        new = new.withColumn(key, F.col(key) + highest).select(*stored.columns)
        new.coalesce(1).write.mode("append").option("compression", "zstd").parquet(f"{root}/{name}")
    return count


def extend_calendar(spark: SparkSession, root: str, cleaned: DataFrame) -> int:
    """Add the days that lead from the stored calendar to the first and last sale of ``cleaned``, without a gap."""
    first, last, _ = date_bounds(cleaned).first()
    if first is None:
        return 0
    low, high = read_stored_table(spark, root, "dim_date").agg(F.min("full_date"), F.max("full_date")).first()
    day = dt.timedelta(days=1)
    spans = [(first, last)] if low is None else [(first, low - day), (high + day, last)]
    missing = [(a, (b - a).days + 1) for a, b in spans if a <= b]
    for start, days in missing:
        dates = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
        calendar(dates).coalesce(1).write.mode("append").option("compression", "zstd").parquet(f"{root}/dim_date")
    return sum(days for _, days in missing)


def in_partitions(partitions: list) -> Column:
    """Whether a fact lies in one of the given partitions; as a plain predicate it prunes the scan.

    The départements of a year form one list, so the expression is no deeper for thousands of partitions.
    """
    outer, inner = FACT_PARTITION_COLUMNS
    values: dict = defaultdict(list)
    for p in partitions:
        values[p[outer]].append(p[inner])
    among = F.lit(False)
    for value, own in values.items():
        listed = F.coalesce(F.col(inner).isin([v for v in own if v is not None]), F.lit(None in own))
        among = among | (F.col(outer).eqNullSafe(F.lit(value)) & listed)
    return among


def update_warehouse(spark: SparkSession, lines: DataFrame, touched: DataFrame, root: str) -> list:
    """Bring the stored facts of the ``touched`` mutations to what ``lines`` say now; returns the rewritten partitions.

    ``lines`` are all current source lines and ``touched`` holds an ``id_mutation`` column. Mutations
    without lines lose their facts. Stored members keep their keys, also those no fact uses any more.
    Partitions whose facts are the same before and after are not written.
    """
    root = root.rstrip("/")
    touched, touched_copy = stored_once(touched.select("id_mutation").distinct(), "touched")
    cleaned, cleaned_copy = stored_once(clean_transactions(parse_source(lines.join(touched, "id_mutation", "left_semi"))), "cleaned")
    append_members(spark, root, "dim_location", "location_sk", with_region(location_members(cleaned)), ("code_commune", "code_postal"))
    append_members(spark, root, "dim_property_type", "property_type_sk", property_type_members(cleaned), ("type_local",))
    extend_calendar(spark, root, cleaned)

    dims = {n: read_stored_table(spark, root, n) for n in ("dim_date", "dim_location", "dim_property_type")}
    facts = key_facts(cleaned, *dims.values(), {n: d.count() for n, d in dims.items()})
    stored = read_stored_fact(spark, root)
    before = stored.join(touched, "id_mutation", "left_semi").select(*facts.columns)
    changes = facts.exceptAll(before).unionAll(before.exceptAll(facts))
    partitions = changes.select(*FACT_PARTITION_COLUMNS).distinct().collect()  # one row per partition, not per fact
    if partitions:
        changed = in_partitions(partitions)
        kept = stored.where(changed).join(touched, "id_mutation", "left_anti").select(*facts.columns)
        content, content_copy = stored_once(kept.unionAll(facts.where(changed)), "partitions")
        filled = {tuple(r) for r in content.select(*FACT_PARTITION_COLUMNS).distinct().collect()}
        emptied = [p for p in partitions if tuple(p) not in filled]
        left = stored.where(in_partitions(emptied)).select(F.input_file_name().alias("file")).distinct().collect() if emptied else []
        write_fact(content, f"{root}/fact_transactions", replace="partitions")
        for folder in {unquote(r["file"]).rsplit("/", 1)[0] for r in left}:  # a dynamic overwrite can't empty a partition
            content.drop(*FACT_PARTITION_COLUMNS).limit(0).write.mode("overwrite").parquet(folder)
        delete_stored(spark, content_copy)
    delete_stored(spark, cleaned_copy)
    delete_stored(spark, touched_copy)
    return partitions


def incremental_load(
    spark: SparkSession,
    manifest: DataFrame,
    lines: DataFrame,
    raw_path: str,
    root: str,
    cutoff: dt.datetime = dt.datetime(2024, 1, 1),
) -> DataFrame:
    """Store the warehouse of the extracts landed before ``cutoff``, load those landed since into it, and return the stored fact."""
    new = store_earlier_extracts(spark, manifest, lines, raw_path, root, cutoff)
    update_warehouse(spark, read_raw_table(spark, raw_path), new, root)
    return read_stored_fact(spark, root)


def newest_files(accepted: DataFrame) -> DataFrame:
    """Per extract, its latest accepted delivery (ties: the largest path)."""
    pair = ["extract_year", "extract_departement"]
    latest = F.max(F.struct("modified_at", "file_path", "file_id")).alias("latest")
    return accepted.groupBy(*pair).agg(latest).select(*pair, "latest.file_id", "latest.file_path")


def edition_update(spark: SparkSession, manifest: DataFrame, lines: DataFrame, raw_path: str, root: str) -> DataFrame:
    """Store the warehouse of each extract's first delivery, bring it to the newest deliveries, and return the stored fact."""
    ingest(spark, manifest, lines, raw_path)
    wh = build_warehouse_from_lines(read_raw_table(spark, raw_path))
    write_warehouse(wh, root)
    wh.release()
    accepted = accepted_files(manifest)
    newest = newest_files(accepted).checkpoint(eager=True)
    loaded = chosen_files(accepted).select("file_id", "extract_year", "extract_departement", "file_path")
    replaced = loaded.join(newest, "file_id", "left_anti")
    replacing = newest.join(loaded, "file_id", "left_anti")
    touched = tag_lines(replaced.unionByName(replacing), lines)
    update_warehouse(spark, tag_lines(newest, lines), touched, root)
    return read_stored_fact(spark, root)
