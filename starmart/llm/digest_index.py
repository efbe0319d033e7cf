"""Exact copies across deliveries: a stored index of text digests that every new batch is checked against.

The index is a Parquet table with a row per distinct text, bucketed and sorted by digest. A batch is
reduced to its own distinct digests, which are then merged with the matching buckets; only the batch
is shuffled, however large the index has grown. Digests that the index lacks are appended.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "digest binary, keep_id bigint"


@contextmanager
def index_table(spark: SparkSession, path: str, buckets: int) -> Iterator[str]:
    """The index at ``path`` (empty if new) under a table name for as long as the context lasts. Its files stay.

    ``buckets`` must be the same whenever an index is opened.
    """
    name = f"digests_{uuid.uuid4().hex}"
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({INDEX_SCHEMA}) USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def with_digest(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``digest``, the SHA-256 of the whole text in UTF-8. Null counts as empty."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(*keep, F.unhex(F.sha2(text, 256)).alias("digest"))


def add_batch(batch: DataFrame, path: str, buckets: int = 64) -> None:
    """Append the digests of a batch (``doc_id``, ``digest``) that the index at ``path`` lacks.

    Of equal texts in a batch the largest id stands for all; a text that the index has keeps the id it
    has there. So a batch that is added again, also after a run that stopped half-way, changes
    nothing. Texts whose ids are all null are kept with a null id.
    """
    with index_table(batch.sparkSession, path, buckets) as name:
        new_texts(batch, batch.sparkSession.table(name)).write.insertInto(name)


def new_texts(batch: DataFrame, index: DataFrame) -> DataFrame:
    """A row like those of the ``index`` for each text of ``batch`` that it lacks."""
    texts = batch.groupBy("digest").agg(F.max("doc_id").cast("bigint").alias("keep_id"))
    return texts.join(index.select("digest").hint("merge"), "digest", "left_anti")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``digest`` and ``keep_id`` of every text in the index."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def with_kept_ids(digests: DataFrame, index: DataFrame) -> DataFrame:
    """``digests`` with what the ``index`` has on their text, and ``kept``: whether the row is the one that stays.

    Give a stored index, read without its buckets: Spark can then split the rows of a text that is
    copied very often over several tasks.
    """
    return digests.join(index, "digest", "left").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
