import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from starmart.operators.components import connected
from starmart.plans.neighbourhood import EARTH_RADIUS, _linked_cells, sale_hotspots

CLEANED = "id_mutation string, numero_disposition int, type_local string, date_mutation date, prix_m2 bigint, code_commune string"
LINES = "id_mutation string, numero_disposition string, longitude string, latitude string"


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", range(2))
def test_components(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1060)] + [(2000, k) for k in range(2001, 2050)]
    want = components({n for e in edges for n in e}, edges)
    got = {r["node"]: r["root"] for r in connected(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}


def ground(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(h))


def plain_hotspots(sales, radius, least):
    near = {s: [t for t in sales if ground(sales[s][0], sales[t][0]) <= radius] for s in sales}
    dense = {s for s in sales if len(near[s]) >= least}
    key = {s: (s[0], s[1] is None, s[1] or 0) for s in dense}
    area = components(key.values(), [(key[s], key[t]) for s in dense for t in near[s] if t in dense])
    out = []
    for root in set(area.values()):
        members = [s for s in dense if area[key[s]] == root]
        first = min(members, key=key.get)
        prices, communes = zip(*(sales[s][1:] for s in members), strict=True)
        out.append((*first, len(members), len(set(communes)), float(median(prices))))
    return sorted(out, key=str)


@pytest.mark.parametrize(("west", "south"), [(2.3, 48.8), (179.99, -17.0)])
def test_same_areas_as_a_plain_clustering(spark, west, south):
    rng = random.Random(5)
    sales = {}
    for k in range(420):
        if k % 6 == 0:
            at = (west, south)  # many sales at one address
        else:
            at = (west + rng.random() * 0.06, south + rng.random() * 0.04)
        at = (at[0] - 360 if at[0] >= 180 else at[0], at[1])
        sales[f"m{k // 2}", None if k % 2 else 1] = (at, rng.randrange(500, 9000), f"c{rng.randrange(4)}")
    rows = [(m, d, "Maison", None, p, c) for (m, d), (_, p, c) in sales.items()]
    cleaned = spark.createDataFrame(rows, CLEANED).selectExpr("* except (date_mutation)", "DATE'2023-05-01' AS date_mutation")
    lines = [(m, None if d is None else str(d), repr(at[0]), repr(at[1])) for (m, d), (at, *_) in sales.items()] * 2
    for radius, least in ((300.0, 6), (300.0, 1), (450.0, 10)):
        got = sale_hotspots(cleaned, spark.createDataFrame(lines, LINES), radius, least).collect()
        assert sorted((tuple(r) for r in got), key=str) == plain_hotspots(sales, radius, least)


def test_no_sales_no_areas(spark):
    assert sale_hotspots(spark.createDataFrame([], CLEANED), spark.createDataFrame([], LINES)).count() == 0


def test_spots_of_cells_that_are_linked_anyway_are_not_compared(spark):
    # A row of crowded cells, each linked with the next; only the last one lies apart from its neighbour's outermost spots.
    rows = [((k,), k + n / 100, 0.0, 0.0) for k in range(4) for n in range(100)] + [((4,), 4.9, 0.0, 0.0)]
    dense = spark.createDataFrame(rows, "cell struct<x: int>, x double, y double, z double").withColumn("spot", F.lit(1))
    pairs = spark.createDataFrame([((a,), (b,)) for a in range(5) for b in (a + 1, a + 2) if b < 5], "cell struct<x: int>, near_cell struct<x: int>")
    compared = []

    def beside(left, right, cell_pairs):
        compared.extend((r["cell"].x, r["near_cell"].x) for r in cell_pairs.collect())
        return cell_pairs.where("false")

    roots = {r["cell"].x: r["root"].x for r in _linked_cells(dense, pairs, 0.5, beside).collect()}
    assert roots == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4}
    assert sorted(compared) == [(2, 4), (3, 4)]
