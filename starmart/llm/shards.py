"""Shards of nearly equal bytes that keep documents with similar metadata together: a k-d tree over metadata.

A node with too many bytes is split along its widest dimension at the median weighted by bytes.
Medians come from histograms that Spark sums, narrowed until one row is left, so no node is ever
sorted or gathered. The driver holds one row per node.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.llm.near_copies import stored
from starmart.operators.keys import assign_dense_key, lookup

BINS = 1024
SLOTS_AT_ONCE = 10_000


def ranked(rows: DataFrame, column: str) -> DataFrame:
    """Replace the texts of a column by their rank among its different texts, from 1; null becomes 0."""
    texts = rows.where(F.col(column).isNotNull()).select(column).distinct()
    ranks, different = assign_dense_key(texts, [column], "rank")
    return lookup(rows, ranks, [column], different).withColumn(column, F.coalesce("rank", F.lit(0)).cast("double")).drop("rank")


def _table(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A few rows of the driver as a table, small enough for any executor."""
    made = df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))
    return F.broadcast(made)


def _median_cuts(rows: DataFrame, nodes: list[dict]) -> list[dict]:
    """For each node the last key, and the last tie at that key, that go left."""
    for node in nodes:
        node |= {"tied": False, "below": 0, "key": 0.0}
    found, open_nodes = [], nodes
    while open_nodes:
        schema = "node bigint, dim int, low double, high double, below bigint, goal double, tied boolean, key double"
        state = _table(rows, [{k: n[k] for k in ("node", "dim", "low", "high", "below", "goal", "tied", "key")} for n in open_nodes], schema)
        value = F.get("at", F.col("dim"))
        seen = rows.join(state, "node").withColumn("x", F.when(F.col("tied"), F.when(value == F.col("key"), F.col("tie"))).otherwise(value))
        width = F.greatest(F.col("high") - F.col("low"), F.lit(1e-300))
        bin_ = F.least(F.floor((F.col("x") - F.col("low")) / width * BINS), F.lit(BINS - 1))
        bins = seen.where("x BETWEEN low AND high").groupBy("node", "below", "goal", bin_.alias("bin"))
        bins = bins.agg(F.sum("size").alias("size"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.count("*").alias("n"))
        upto = F.col("below") + F.sum("size").over(Window.partitionBy("node").orderBy("bin"))  # BINS rows a node
        cut = bins.withColumn("upto", upto).where("upto >= goal").groupBy("node").agg(F.min_by(F.struct("upto", "size", "x0", "x1", "n"), "bin").alias("b"))
        cuts = {r["node"]: r["b"] for r in cut.collect()}
        still = []
        for node in open_nodes:
            b = cuts[node["node"]]
            node["below"] = b["upto"] - b["size"]
            if b["x0"] < b["x1"]:
                node |= {"low": b["x0"], "high": b["x1"]}
                still.append(node)
            elif not node["tied"]:
                node |= {"tied": True, "key": b["x0"], "low": 0.0, "high": float(2**53)}
                still.append(node)
            else:  # one row is left: it goes where it leaves the halves closer to equal
                left = b["upto"] - node["goal"] <= node["goal"] - node["below"]
                found.append({"node": node["node"], "dim": node["dim"], "key": node["key"], "tie": b["x0"] if left else b["x0"] - 1})
        open_nodes = still
    return found


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Put every document into a shard of about ``target_bytes``, or into ``shards`` shards of equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, null: none, plus 1), ``text_crc32``, ``shard`` from
    0 and ``slot``, gapless from 0 in each shard. ``dimensions`` are numbers or texts, as expressions over
    ``docs``; a text counts by its rank among all different ones, a null as 0. Rows with equal metadata are told apart by their place in the input, so ties
    and repeated rows are spread like others. An empty table has no shards.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(data) + 1).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.monotonically_increasing_id().cast("double").alias("tie"),
        *(d.alias(f"at{k}") for k, d in enumerate(dimensions.values())),
    )
    texts = [f.name for f in rows.schema if f.name.startswith("at") and f.dataType == StringType()]
    reach = range(len(dimensions))
    rows = stored(rows, "sizes")
    for column in texts:
        rows = ranked(rows, column)
    at = F.array(*(F.coalesce(F.col(f"at{k}").cast("double"), F.lit(0.0)) for k in reach)).alias("at")
    rows = rows.select("doc_id", "size", "text_crc32", at, "tie", F.lit(0).cast("bigint").alias("node"))
    rows = stored(rows, "places") if texts else rows
    extent = [f(F.col("at")[k]).alias(f"{f.__name__}{k}") for k in reach for f in (F.min, F.max)]
    spans, leaves, level = None, {}, 0
    while True:
        stats = rows.groupBy("node").agg(F.sum("size").alias("size"), *extent).collect()  # one row per node
        if spans is None:
            total = sum(r["size"] for r in stats)
            spans = [max((r[f"max{k}"] - r[f"min{k}"] for r in stats), default=0) or 1 for k in reach]
            leaves = {0: shards or max(1, round(total / target_bytes))}
        nodes = []
        for r in stats:
            if (n := leaves[r["node"]]) > 1:
                dim = max(reach, key=lambda k, r=r: (r[f"max{k}"] - r[f"min{k}"]) / spans[k])
                nodes.append({"node": r["node"], "dim": dim, "low": r[f"min{dim}"], "high": r[f"max{dim}"], "goal": r["size"] * (n // 2) / n})
        if not nodes:
            break
        # A node keeps its number on the left; the right half is numbered after the left half's leaves.
        step = {n["node"]: leaves[n["node"]] // 2 for n in nodes}
        cuts = [c | {"step": step[c["node"]]} for c in _median_cuts(rows, nodes)]
        at = F.get("at", F.col("dim"))
        right = (at > F.col("key")) | ((at == F.col("key")) & (F.col("tie") > F.col("last")))
        table = _table(rows, [{("last" if k == "tie" else k): v for k, v in c.items()} for c in cuts], "node bigint, dim int, key double, last double, step bigint")
        moved = F.col("node") + F.when(right, F.col("step")).otherwise(0)
        rows = rows.join(table, "node", "left").select("doc_id", "size", "text_crc32", "at", "tie", moved.alias("node"))
        for node, left in step.items():
            leaves |= {node: left, node + left: leaves[node] - left}
    return with_slots(rows.select("doc_id", "size", "text_crc32", F.col("node").cast("int").alias("shard"), "tie"))


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps: by ``tie`` within groups, groups one after another."""
    groups = max(1, rows.count() // SLOTS_AT_ONCE)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("tie"), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("tie")) - 1
    numbered = rows.withColumn("place", place).join(counts, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
