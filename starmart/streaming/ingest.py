"""Continuous landing-zone ingest: manifest rows arrive as a stream, extracts are loaded once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.ingest import ingest
from starmart.schemas import MANIFEST_SCHEMA


def manifest_stream(spark: SparkSession, manifest_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Manifest rows landing as Parquet files in ``manifest_dir``, oldest file first."""
    return (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .parquet(manifest_dir)
    )


def start_landing_ingest(
    spark: SparkSession,
    manifest_dir: str,
    lines: DataFrame,
    raw_path: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting extracts as their manifest rows land.

    Every micro-batch runs the batch ingest: per (extract_year, extract_departement) the earliest
    accepted file is loaded unless the pair is already in the raw table. Progress is kept in
    ``checkpoint``; a micro-batch replayed after a stop finds its pairs present (or rewrites them
    with dynamic partition overwrite), so restarts neither lose nor duplicate files.
    ``available_now`` processes what has landed and stops; otherwise the query keeps running.
    """

    def load(batch: DataFrame, epoch_id: int) -> None:
        ingest(batch.sparkSession, batch, lines, raw_path)

    writer = manifest_stream(spark, manifest_dir, files_per_trigger).writeStream.foreachBatch(load)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
