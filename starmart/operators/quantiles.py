"""Exact grouped percentiles with linear interpolation, computed without holding a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of |value|: values are split into order-preserving logarithmic buckets
# (at most about 1,000 for any double), so the running sum of one group is spread over tasks.
BUCKETS_PER_OCTAVE = 8


def value_bucket(v: Column) -> Column:
    """Order-preserving bucket of a numeric value: sign(v) * floor(8 * log2(|v| + 1))."""
    mag = F.floor(F.log2(F.abs(v.cast("double")) + F.lit(1.0)) * BUCKETS_PER_OCTAVE)
    return F.when(v < 0, -mag).otherwise(mag).cast("int")


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    count_name: str = "priced",
) -> DataFrame:
    """Exact percentiles of the non-NULL ``value`` per group, interpolated linearly.

    For n sorted values, percentile p is the value at zero-based position h = (n - 1) * p,
    interpolated between positions floor(h) and ceil(h); p = 0.5 is the median (the mean of the
    two middle values for an even count).

    Plan: count each distinct (group, value) with a map-side-combined aggregate; total those
    counts per (group, value bucket) and take running offsets over the buckets of a group (a
    group has at most about a thousand buckets); give every distinct value its rank as the
    bucket offset plus a running sum inside its (group, bucket); then pick the values at the
    needed ranks in one more aggregate. No task ever holds all values of a group, so a group
    holding a large share of the rows is spread like any other. Groups without a non-NULL value
    are absent. Output: the group columns, ``count_name`` (n) and one double per entry of
    ``probs``.
    """
    v = F.col(value)
    g = list(groups)
    counts = (
        df.where(v.isNotNull())
        .groupBy(*g, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_b", value_bucket(v))
    )
    per_bucket = counts.groupBy(*g, "_b").agg(F.sum("_cnt").alias("_bcnt"))
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_boff", F.coalesce(F.sum("_bcnt").over(earlier), F.lit(0))).withColumn(
        "_n", F.sum("_bcnt").over(Window.partitionBy(*g))
    )
    keys = [*g, "_b"]
    offsets = per_bucket.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_boff", "_n")
    cond = [counts[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys]
    ranked = counts.join(offsets, cond, "inner").drop(*[f"_k_{k}" for k in keys])
    inside = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("_cum", F.col("_boff") + F.sum("_cnt").over(inside))

    cols = {}
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        cols[f"_h_{name}"] = h
        cols[f"_lo_{name}"] = F.floor(h)
        cols[f"_hi_{name}"] = F.ceil(h)
    ranked = ranked.withColumns(cols)
    aggs = [F.max("_n").alias(count_name)]
    for name in probs:
        aggs += [
            F.min(F.when(F.col("_cum") > F.col(f"_lo_{name}"), v)).cast("double").alias(f"_vlo_{name}"),
            F.min(F.when(F.col("_cum") > F.col(f"_hi_{name}"), v)).cast("double").alias(f"_vhi_{name}"),
            F.max(F.col(f"_h_{name}") - F.col(f"_lo_{name}")).alias(f"_frac_{name}"),
        ]
    picked = ranked.groupBy(*g).agg(*aggs)
    out = [F.col(c) for c in g] + [F.col(count_name)]
    for name in probs:
        lo, hi, frac = F.col(f"_vlo_{name}"), F.col(f"_vhi_{name}"), F.col(f"_frac_{name}")
        out.append(F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return picked.select(*out)


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str, count_name: str = "priced") -> DataFrame:
    """Exact median of the non-NULL ``value`` per group (see :func:`exact_percentiles`)."""
    return exact_percentiles(df, groups, value, {name: 0.5}, count_name=count_name)
