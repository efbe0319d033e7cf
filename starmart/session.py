"""Where jobs keep intermediate and output tables: under the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    On a cluster this must be storage every executor reaches; the library never picks a
    machine-local folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stored_once(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df`` written to a fresh scratch path and read back, and that path.

    Unlike cached rows, which Spark finds again by their plan, the copy belongs to one caller.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def delete_stored(spark: SparkSession, path: str) -> None:
    """Delete a copy made by :func:`stored_once`."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/starmart/{label}-{uuid.uuid4().hex}"
