"""Small price summaries, one per fact partition, that answer for any set of partitions without the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import FACT_PARTITION_COLUMNS

#: Size of a quantile sketch; its rank error is about a quarter of a percent, its bytes grow with it.
QUANTILE_SIZE = 1_500
#: Base-2 logarithm of the registers of a distinct-count sketch (16 KB at most, error about 0.8%).
DISTINCT_SIZE = 14
DECILES = [p / 10 for p in range(1, 10)]
SUMMARY_SCHEMA = "facts bigint, priced bigint, mutations binary, prices binary, year int, code_departement string"


def store_summaries(fact: DataFrame, path: str) -> None:
    """Store one summary for each partition present in ``fact``; those of other partitions stay as stored.

    A summary holds exact counts and two mergeable sketches, of sale ids and of prices per m², so its size is
    bounded whatever the partition's. Sketches are merged from partial ones, so no task sees a whole partition.
    """
    summaries = fact.groupBy(*FACT_PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("facts"),
        F.count("prix_m2").alias("priced"),
        F.hll_sketch_agg("id_mutation", DISTINCT_SIZE).alias("mutations"),
        F.kll_sketch_agg_double(F.col("prix_m2").cast("double"), QUANTILE_SIZE).alias("prices"),
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FACT_PARTITION_COLUMNS).parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one row per fact partition."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def price_levels(summaries: DataFrame, *groups: str) -> DataFrame:
    """Merge summaries by ``groups``: counts, distinct sales and price deciles (NULL without a price)."""
    merged = summaries.groupBy(*groups).agg(
        F.sum("facts").alias("facts"),
        F.sum("priced").alias("priced"),
        F.hll_sketch_estimate(F.hll_union_agg("mutations")).alias("approx_mutations"),
        # Sketches without a value add nothing, and a group may have no other.
        F.kll_merge_agg_double(F.when(F.col("priced") > 0, F.col("prices")), QUANTILE_SIZE).alias("prices"),
    )
    deciles = F.kll_sketch_get_quantile_double("prices", F.array(*map(F.lit, DECILES)))
    return merged.select(*groups, "facts", "priced", "approx_mutations", F.when(F.col("priced") > 0, deciles).alias("deciles"))


def rolling_price_levels(summaries: DataFrame, years: int = 3) -> DataFrame:
    """Price levels per département and year with facts, over that year and the ``years - 1`` before it."""
    dated = summaries.where(F.col("year").isNotNull())
    # Each summary counts towards its own year and the next ones; only years that have a summary are asked for.
    covering = dated.withColumn("year", F.explode(F.sequence("year", F.col("year") + (years - 1))))
    asked = dated.select(F.col("code_departement").alias("asked_departement"), F.col("year").alias("asked_year"))
    same = F.col("code_departement").eqNullSafe(F.col("asked_departement")) & (F.col("year") == F.col("asked_year"))
    return price_levels(covering.join(asked, same, "left_semi"), "code_departement", "year")
