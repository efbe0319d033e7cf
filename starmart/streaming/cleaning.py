"""An incrementally maintained cleaned-sales table and its monthly volume, fed by the raw-table stream.

The cleaned table is keyed by (id_mutation, numero_disposition) and stored in buckets of
that key by year and hash. Each micro-batch of new raw lines is typed and filtered, reduced to one candidate per
key, and merged with the stored rows of the buckets it touches: the kept row of a key is the
first under the cleaning order over every row seen so far, so the final table equals the batch
cleaning whatever the arrival order. Touched buckets are rewritten with dynamic partition
overwrite (an upsert by key).

Each stored row records the micro-batch that last changed it and the monthly attributes of the
row it replaced. The monthly volume (sales and value per year, month and département) is
updated from those changes and stored as one small version per micro-batch. A micro-batch that
is replayed after a stop recomputes the same changes and skips a monthly update that was already
stored, so restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from starmart.operators.cleaning import (
    DEDUPE_ORDER,
    add_sale_attributes,
    drop_non_positive_price,
    drop_residential_without_area,
    first_per_key,
)
from starmart.schemas import CLEANED_SCHEMA, DISPOSITION_KEY, RAW_TABLE_SCHEMA, REQUIRED_COLUMNS
from starmart.sources.extracts import parse_source

BUCKET = "key_bucket"
CHANGED_IN = "changed_in"
REPLACED = "replaced"
VERSION = "version"
MONTHLY_KEY = ("year", "month", "code_departement")
CLEANED_COLUMNS = tuple(f.name for f in CLEANED_SCHEMA.fields)

_REPLACED_TYPE = "struct<year:int,month:tinyint,code_departement:string,valeur_fonciere:double>"
STORED_SCHEMA = (
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEANED_SCHEMA.fields)
    + f", {CHANGED_IN} bigint, {REPLACED} {_REPLACED_TYPE}, {BUCKET} string"
)
MONTHLY_SCHEMA = "year int, month tinyint, code_departement string, sales bigint, total_eur double, version bigint"


def key_bucket(buckets: int):
    """Bucket of the disposition key: the year that leads ``id_mutation``, then a hash of the key.

    An extract holds the sales of one year, so a newly landed one leaves the buckets of all other years alone.
    """
    year = F.coalesce(F.substring("id_mutation", 1, 4), F.lit(""))
    return F.concat(year, F.lit("-"), F.pmod(F.xxhash64(*DISPOSITION_KEY), F.lit(buckets)).cast("string"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        return df if df.inputFiles() else None
    except AnalysisException:
        return None


def read_cleaned(spark: SparkSession, cleaned_path: str) -> DataFrame:
    """The maintained cleaned table, in the columns of the batch cleaning."""
    df = _read(spark, cleaned_path, STORED_SCHEMA)
    if df is None:
        return spark.createDataFrame([], CLEANED_SCHEMA)
    return df.select(*CLEANED_COLUMNS)


def read_monthly(spark: SparkSession, monthly_path: str) -> DataFrame:
    """The latest stored version of the monthly volume."""
    df = _read(spark, monthly_path, MONTHLY_SCHEMA)
    if df is None:
        return spark.createDataFrame([], MONTHLY_SCHEMA).drop(VERSION)
    latest = df.agg(F.max(VERSION)).scalar()
    return df.where(F.col(VERSION) == latest).drop(VERSION)


def _month_parts(year, month, dep, value, sign: int) -> F.Column:
    return F.struct(
        year.alias("year"), month.alias("month"), dep.alias("code_departement"),
        F.lit(sign).cast("long").alias("sales"), (value * sign).alias("total_eur"),
    )


def upsert_batch(spark: SparkSession, raw_lines: DataFrame, cleaned_path: str, monthly_path: str, epoch: int, buckets: int) -> None:
    """Merge one micro-batch of raw lines into the cleaned table and the monthly volume."""
    valid = drop_residential_without_area(drop_non_positive_price(parse_source(raw_lines)))
    candidates = first_per_key(valid, DISPOSITION_KEY, DEDUPE_ORDER).withColumn(BUCKET, key_bucket(buckets))
    candidates = candidates.checkpoint(eager=True)
    touched = [r[0] for r in candidates.select(BUCKET).distinct().collect()]
    if not touched:
        return
    stored = _read(spark, cleaned_path, STORED_SCHEMA)
    if stored is not None:
        stored = stored.where(F.col(BUCKET).isin(touched))
        pool = stored.select(*REQUIRED_COLUMNS, BUCKET).unionByName(candidates.select(*REQUIRED_COLUMNS, BUCKET))
    else:
        pool = candidates.select(*REQUIRED_COLUMNS, BUCKET)
    kept = add_sale_attributes(first_per_key(pool, (*DISPOSITION_KEY, BUCKET), DEDUPE_ORDER))
    if stored is not None:
        old = stored.select(*[F.col(c).alias(f"o_{c}") for c in stored.columns])
        cond = [kept[k].eqNullSafe(old[f"o_{k}"]) for k in (*DISPOSITION_KEY, BUCKET)]
        joined = kept.join(old, cond, "left")
        same = F.lit(True)
        for c in DEDUPE_ORDER:
            same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
        known = F.col(f"o_{DISPOSITION_KEY[0]}").isNotNull()
        previous = F.when(
            known,
            F.struct(
                F.col("o_year").alias("year"), F.col("o_month").alias("month"),
                F.col("o_code_departement").alias("code_departement"), F.col("o_valeur_fonciere").alias("valeur_fonciere"),
            ),
        ).cast(_REPLACED_TYPE)
        merged = joined.select(
            *CLEANED_COLUMNS,
            F.when(known & same, F.col(f"o_{CHANGED_IN}")).otherwise(F.lit(epoch)).cast("long").alias(CHANGED_IN),
            F.when(known & same, F.col(f"o_{REPLACED}")).otherwise(previous).alias(REPLACED),
            BUCKET,
        )
    else:
        merged = kept.select(
            *CLEANED_COLUMNS, F.lit(epoch).cast("long").alias(CHANGED_IN), F.lit(None).cast(_REPLACED_TYPE).alias(REPLACED), BUCKET
        )
    merged = merged.checkpoint(eager=True)
    (
        merged.hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(BUCKET)
        .parquet(cleaned_path)
    )
    _update_monthly(spark, merged.where(F.col(CHANGED_IN) == epoch), monthly_path, epoch)


def _update_monthly(spark: SparkSession, changed: DataFrame, monthly_path: str, epoch: int) -> None:
    stored = _read(spark, monthly_path, MONTHLY_SCHEMA)
    if stored is not None and stored.agg(F.max(VERSION)).collect()[0][0] >= epoch:
        return
    added = changed.where(F.col("date_mutation").isNotNull()).select(
        _month_parts(F.col("year"), F.col("month"), F.col("code_departement"), F.col("valeur_fonciere"), 1).alias("d")
    )
    removed = changed.where(F.col(f"{REPLACED}.year").isNotNull()).select(
        _month_parts(
            F.col(f"{REPLACED}.year"), F.col(f"{REPLACED}.month"), F.col(f"{REPLACED}.code_departement"),
            F.col(f"{REPLACED}.valeur_fonciere"), -1,
        ).alias("d")
    )
    deltas = added.unionByName(removed).select("d.*")
    if stored is not None:
        latest = stored.agg(F.max(VERSION)).collect()[0][0]
        deltas = deltas.unionByName(stored.where(F.col(VERSION) == latest).drop(VERSION))
    totals = deltas.groupBy(*MONTHLY_KEY).agg(F.sum("sales").alias("sales"), F.sum("total_eur").alias("total_eur"))
    totals = totals.where(F.col("sales") != 0).withColumn(VERSION, F.lit(epoch).cast("long"))
    (
        totals.repartition(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION)
        .parquet(monthly_path)
    )


def raw_stream(spark: SparkSession, raw_path: str, files_per_trigger: int = 4) -> DataFrame:
    """New files of the partitioned raw table as a stream of lines."""
    return spark.readStream.schema(RAW_TABLE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(raw_path)


def start_cleaning(
    spark: SparkSession,
    raw_path: str,
    cleaned_path: str,
    monthly_path: str,
    checkpoint: str,
    buckets: int = 64,
    files_per_trigger: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the cleaned table and the monthly volume up to date with the raw table."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_batch(batch.sparkSession, batch, cleaned_path, monthly_path, epoch_id, buckets)

    writer = raw_stream(spark, raw_path, files_per_trigger).writeStream.foreachBatch(merge)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
