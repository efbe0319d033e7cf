"""Data-quality reports over the source lines and the cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import lenient_date, lenient_double, lenient_int
from starmart.functions.regions import default_region
from starmart.operators.cleaning import area_ok, price_ok
from starmart.operators.keys import bounded_broadcast
from starmart.plans.warehouse import date_bounds
from starmart.schemas import DISPOSITION_KEY, DOUBLE_COLUMNS, INTEGER_COLUMNS




def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def single_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row, in a single job (no cross join)."""
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    cols = [c for f in frames for c in f.columns]
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def cleaning_funnel(parsed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row: rows in, left after each cleaning rule, and cleaned rows with missing attributes."""
    p_ok, a_ok = price_ok(), area_ok()
    src = parsed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        _count_if(p_ok).alias("after_price"),
        _count_if(p_ok & a_ok).alias("after_area"),
    )
    out = cleaned.agg(
        F.count(F.lit(1)).alias("cleaned"),
        _count_if(F.col("date_mutation").isNull()).alias("null_date"),
        _count_if(F.col("code_postal").isNull()).alias("null_postcode"),
        _count_if(F.col("type_local").isNull()).alias("null_type"),
        _count_if(F.col("prix_m2").isNull()).alias("null_prix_m2"),
        _count_if(F.col("surface_reelle_bati") == 0).alias("zero_area"),
    )
    return single_row(src, out)


def rejected_rows_by_rule(parsed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows removed by each cleaning rule, per département (the first rule that removes a row).

    Duplicates per département are the rows left after the area rule minus the cleaned rows, as
    every key keeps exactly one of its rows; no per-key join is needed.
    """
    p_ok, a_ok = price_ok(), area_ok()
    dep = "code_departement"
    src = parsed.groupBy(dep).agg(
        _count_if(~p_ok).alias("price"),
        _count_if(p_ok & ~a_ok).alias("area"),
        _count_if(p_ok & a_ok).alias("_after_area"),
    )
    kept = cleaned.groupBy(dep).agg(F.count(F.lit(1)).alias("_kept"))
    joined = src.join(kept, src[dep].eqNullSafe(kept[dep]), "left").select(
        src[dep], "price", "area", (F.col("_after_area") - F.coalesce(F.col("_kept"), F.lit(0))).alias("duplicate")
    )
    long = joined.unpivot([dep], ["price", "area", "duplicate"], "rule", "rejected")
    return long.where(F.col("rejected") > 0).select("rule", dep, F.col("rejected").cast("long"))


def departement_regions(lines: DataFrame) -> DataFrame:
    """Each département code of the source (NULL included) with its default region and line count."""
    g = lines.groupBy("code_departement").agg(F.count(F.lit(1)).alias("lines"))
    return g.select("code_departement", default_region(F.col("code_departement")).alias("region"), "lines")


def commune_spelling_conflicts(cleaned: DataFrame) -> DataFrame:
    """Location keys whose cleaned rows disagree on commune name or département.

    Two aggregates: distinct (key, name, département) variants first, then per key, so a
    commune with many rows is reduced before it reaches one task.
    """
    key = ["code_commune", "code_postal"]
    variants = cleaned.groupBy(*key, "nom_commune", "code_departement").agg(F.count(F.lit(1)).alias("_rows"))
    pair = F.struct(
        F.col("nom_commune").isNotNull().alias("_n"),
        F.col("nom_commune").alias("nom_commune"),
        F.col("code_departement").isNotNull().alias("_d"),
        F.col("code_departement").alias("code_departement"),
    )
    g = variants.groupBy(*key).agg(
        F.count(F.lit(1)).alias("variants"), F.min(pair).alias("_kept"), F.sum("_rows").alias("cleaned_rows")
    )
    return g.where(F.col("variants") > 1).select(
        *key,
        "variants",
        F.col("_kept.nom_commune").alias("kept_name"),
        F.col("_kept.code_departement").alias("kept_departement"),
        F.col("cleaned_rows").cast("long"),
    )


def large_dispositions(lines: DataFrame, min_lines: int = 20) -> DataFrame:
    """Dispositions spread over at least ``min_lines`` raw lines (portfolio sales)."""
    num = lenient_int(F.col("numero_disposition")).alias("numero_disposition")
    typed = lines.select("id_mutation", num, "file_id", "type_local")
    # Few dispositions are large, so files and types are told apart for those alone.
    sizes = typed.groupBy(*DISPOSITION_KEY).agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= min_lines)
    large = sizes.select(F.col("id_mutation").alias("_id"), F.col("numero_disposition").alias("_number"))
    same = F.col("id_mutation").eqNullSafe(F.col("_id")) & F.col("numero_disposition").eqNullSafe(F.col("_number"))
    # Distinct counts expand their input, so lines are counted per file and type first.
    counted = typed.join(large, same, "left_semi").groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*DISPOSITION_KEY).agg(
        F.sum("n").alias("lines"),
        F.countDistinct("file_id").alias("files"),
        F.countDistinct("type_local").alias("types"),
    )


def malformed_cells_report(lines: DataFrame) -> DataFrame:
    """Per typed source column: non-NULL cells that fail typing, and NULL cells (always five rows)."""
    rules = {c: lenient_int for c in INTEGER_COLUMNS} | {c: lenient_double for c in DOUBLE_COLUMNS}
    rules["date_mutation"] = lenient_date
    aggs = []
    for c, rule in rules.items():
        cell = F.col(c)
        aggs += [_count_if(cell.isNotNull() & rule(cell).isNull()).alias(f"{c}__bad"), _count_if(cell.isNull()).alias(f"{c}__null")]
    wide = lines.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__bad`, `{c}__null`" for c in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as (column_name, bad_cells, null_cells)")


def parse_dates(lines: DataFrame) -> DataFrame:
    """Each distinct sale-date text (NULL included) with the date it names and its line count."""
    g = lines.groupBy(F.col("date_mutation").alias("date_text")).agg(F.count(F.lit(1)).alias("lines"))
    return g.select("date_text", lenient_date(F.col("date_text")).alias("sale_date"), "lines")


def raw_line_duplicates(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files holding exact repeated lines (every column equal, NULL equal to NULL).

    Lines are told apart by a SHA-256 digest of all their cells, so that whole lines needn't be shuffled.
    """
    texts = [F.col(c).cast("string") for c in lines.columns if c != "file_id"]
    # With its length before it, no cell can pass for two.
    cells = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    digests = lines.select("file_id", F.unhex(F.sha2(F.concat(*cells), 256)).alias("_digest"))
    distinct_lines = digests.groupBy("file_id", "_digest").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = distinct_lines.groupBy("file_id").agg(
        F.sum("_copies").cast("long").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    dup = per_file.where(F.col("lines") > F.col("distinct_lines"))
    paths, _ = bounded_broadcast(manifest.select("file_id", "file_path"))
    return dup.join(paths, "file_id", "left").select(
        "file_id", "file_path", "lines", "distinct_lines", (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines")
    )


def cleaned_date_bounds(cleaned: DataFrame) -> DataFrame:
    """First and last cleaned sale date and the number of dated cleaned rows."""
    return date_bounds(cleaned)
