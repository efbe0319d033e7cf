import random

import numpy as np

from starmart.operators.quantiles import exact_percentiles


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None, "c"]:
        n = {"a": 1, "b": 2, None: 57, "c": 400}[g]
        for _ in range(n):
            rows.append((g, rng.choice([None, rng.randint(-50, 300), rng.randint(0, 5)])))
    rows.append(("only-null", None))
    df = spark.createDataFrame(rows, "g string, v long").repartition(6)
    probs = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p0": 0.0, "p100": 1.0}
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    assert "only-null" not in got
    for g in ["a", "b", None, "c"]:
        vals = np.array([v for k, v in rows if k == g and v is not None], dtype=float)
        assert got[g]["priced"] == len(vals)
        for name, p in probs.items():
            assert abs(got[g][name] - np.percentile(vals, p * 100, method="linear")) < 1e-9


def test_wide_values_and_a_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot", float(rng.choice([-1e12, -3.5, -1, 0, 0.25, 1, 2, 7, 1e3, 4096.5, 1e15]) * rng.random())) for _ in range(3000)]
    rows += [("hot", float(v)) for v in (0.0, -0.0, 1e300, -1e300)]
    rows += [("cold", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p99": 0.99}
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    for g in ("hot", "cold"):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["priced"] == len(vals)
        for name, p in probs.items():
            want = np.percentile(vals, p * 100, method="linear")
            assert abs(got[g][name] - want) <= 1e-9 * max(1.0, abs(want))


def test_buckets_preserve_order(spark):
    from pyspark.sql import functions as F

    from starmart.operators.quantiles import value_bucket

    vals = sorted({-1e18, -12345.5, -2.0, -1.0, -0.5, -1e-9, 0.0, 1e-9, 0.5, 1.0, 1.5, 2.0, 3.0, 1023.0, 1024.0, 1e18})
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[1] for r in df.select("v", value_bucket(F.col("v"))).orderBy("v").collect()]
    assert got == sorted(got)
