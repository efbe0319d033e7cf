"""Surrogate keys and dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (in rows) that a lookup join ships to every task; larger ones are shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def assign_dense_key(members: DataFrame, order: Sequence[str], key_name: str) -> tuple[DataFrame, int]:
    """Number distinct ``members`` 1..N in ascending ``order`` (NULL first, text by code point).

    The numbering is distributed: members are range-partitioned and sorted on ``order``, the
    result is checkpointed so partition contents are fixed, and each row's key is its position in
    its partition plus the sizes of all earlier partitions. Only the per-partition sizes (one row
    per partition) are combined in one place. Equal member sets give equal keys.

    Returns the keyed members (``key_name`` first) and N, the member count.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = (
        members.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    offset_rows = offsets.collect()
    total = sum(r["_size"] for r in offset_rows)
    offset_df = members.sparkSession.createDataFrame(
        [(r["_part"], r["_offset"]) for r in offset_rows], "_part int, _offset long"
    )
    keyed = ranged.join(F.broadcast(offset_df), "_part").withColumn(
        key_name, (F.col("_pos") + F.col("_offset") + 1).cast("long")
    )
    return keyed.select(key_name, *[c for c in members.columns]), total


def lookup(facts: DataFrame, dim: DataFrame, on: Sequence[str], dim_rows: int, how: str = "left") -> DataFrame:
    """Join ``facts`` to a dimension on equal natural keys (NULL never matches).

    The dimension is broadcast when its known row count ``dim_rows`` is at most
    ``MAX_BROADCAST_ROWS``; otherwise Spark shuffles both sides (with AQE splitting skewed keys).
    """
    side = F.broadcast(dim) if dim_rows <= MAX_BROADCAST_ROWS else dim
    return facts.join(side, list(on), how)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Count ``df`` and mark it for broadcast only when it has at most ``max_rows`` rows."""
    n = df.count()
    return (F.broadcast(df) if n <= max_rows else df), n
