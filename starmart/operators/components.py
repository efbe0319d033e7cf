"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, among: DataFrame) -> DataFrame:
    """Point the ends ``b`` of every node ``a`` in ``edges`` at the smallest node that ``among`` lists beside ``a``, or ``a``."""
    least = among.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked with (``root``), for every node but the roots themselves.

    ``edges`` has the columns ``a`` and ``b``, of any type that can be ordered, never NULL; direction, repeats and
    loops do not matter. Larger and smaller neighbours are hung under the smallest one by turns, until every
    component is a star. That takes a number of rounds that grows with the logarithm of a component's size. A node's neighbours
    are never gathered, and each round is checkpointed, so lost executors cost one round at most.
    """
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both.where("b > a"), both).distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smallest = down.groupBy("a").agg(F.min("b").alias("least"))
        hung = down.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = hung.unionAll(smallest.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
