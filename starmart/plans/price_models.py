"""Models of house and flat prices: an index free of what happened to sell, and estimates for single sales."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.market import PLAUSIBLE_HIGH, PLAUSIBLE_LOW
from starmart.schemas import DISPOSITION_KEY, RESIDENTIAL_TYPES

#: What the estimate is refined by, from coarse to fine.
LEVELS = (("type_local",), ("code_departement",), ("code_commune",), ("code_commune", "type_local"))
#: A group's own prices count as much as the level above once it has this many sales.
TRUST_FROM = 5


def _residential(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("type_local").isin(*RESIDENTIAL_TYPES) & F.col("year").isNotNull())


def _plausible(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("prix_m2").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH))


def quality_adjusted_price_index(cleaned: DataFrame, base_year: int = 2023) -> DataFrame:
    """Yearly price index per type, from a regression of log price on log area, commune and year.

    Communes can be many, years are few. So Spark takes each commune's effect out by subtracting its
    means, and adds up what is left to one small system of equations per type, which has a row per
    year. The index is NULL where the sales don't tell a year from ``base_year``.
    """
    group = ["type_local", "code_commune"]
    sales = _plausible(_residential(cleaned)).withColumns({"x": F.ln("surface_reelle_bati"), "y": F.ln("valeur_fonciere")})
    sums = {"n": F.count(F.lit(1)), "x": F.sum("x"), "y": F.sum("y"), "xx": F.sum(F.col("x") * F.col("x")), "xy": F.sum(F.col("x") * F.col("y"))}
    yearly = sales.groupBy(*group, "year").agg(*[v.alias(f"s{k}") for k, v in sums.items()])
    # A commune has one entry per year.
    communes = yearly.groupBy(*group).agg(
        F.collect_list(F.struct("year", "sn", "sx", "sy")).alias("years"), *[F.sum(f"s{k}").alias(k) for k in sums]
    ).checkpoint(eager=True)
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    slopes = communes.groupBy("type_local").agg(
        F.sum(F.col("xx") - x * x / n).alias("xx"), F.sum(F.col("xy") - x * y / n).alias("xy"), F.sum("xx").alias("scale")
    ).collect()
    one = communes.select("type_local", "n", "x", "y", "years", F.explode("years").alias("a"))
    per_year = one.groupBy("type_local", F.col("a.year").alias("year")).agg(
        F.sum("a.sn").alias("sales"), F.sum(F.col("a.sx") - F.col("a.sn") * x / n).alias("x"), F.sum(F.col("a.sy") - F.col("a.sn") * y / n).alias("y")
    ).orderBy("type_local", "year").collect()
    two = one.withColumn("b", F.explode("years")).where("a.year != b.year")
    shared = two.groupBy("type_local", F.col("a.year").alias("a"), F.col("b.year").alias("b")).agg(F.sum(F.col("a.sn") * F.col("b.sn") / n).alias("weight")).collect()
    out = []
    for slope in slopes:
        rows = [r for r in per_year if r["type_local"] == slope["type_local"]]
        place = {r["year"]: k for k, r in enumerate(rows)}
        weights = np.zeros((len(rows), len(rows)))
        for r in shared:
            if r["type_local"] == slope["type_local"]:
                weights[place[r["a"]], place[r["b"]]] = r["weight"]
        effects = year_effects(weights, np.array([[r["x"], r["y"]] for r in rows]), slope, place.get(base_year))
        out += [(r["type_local"], r["year"], r["sales"], e) for r, e in zip(rows, effects, strict=True)]
    return cleaned.sparkSession.createDataFrame(out, "type_local string, year int, sales bigint, price_index double")


def year_effects(weights: np.ndarray, sums: np.ndarray, slope, base: int | None) -> list[float | None]:
    """The index of each year from the equations left after taking out the communes.

    ``weights`` says how strongly two years are linked by communes that sold in both, ``sums`` has
    each year's log areas and log prices beyond the means of their communes.
    """
    matrix = np.diag(weights.sum(1)) - weights
    solved, group = np.zeros_like(sums), np.full(len(sums), -1)
    order = [*range(len(sums))] if base is None else [base, *range(len(sums))]
    for first in order:  # years linked by a chain of communes are solved together, against the first of them
        if group[first] >= 0:
            continue
        group[first], reached = first, [first]
        for year in reached:
            new = np.flatnonzero((weights[year] > 0) & (group < 0))
            group[new] = first
            reached.extend(new.tolist())
        rest = reached[1:]
        if rest:
            solved[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], sums[rest])
    left = slope["xx"] - sums[:, 0] @ solved[:, 0]
    known = left > 1e-11 * slope["scale"]  # otherwise commune and year tell the area, and the slope can't be told
    b = (slope["xy"] - sums[:, 0] @ solved[:, 1]) / left if known else 0.0
    effects = solved[:, 1] - b * solved[:, 0]
    told = (group == base) & (known | (np.abs(solved[:, 0]) < 1e-9)) if base is not None else np.zeros(len(sums), bool)
    return [100 * math.exp(e) if t else None for e, t in zip(effects.tolist(), told, strict=True)]


def price_estimates(cleaned: DataFrame, target_year: int = 2024) -> DataFrame:
    """Estimated price per m² of every house and flat sold in ``target_year``, learnt from earlier years only.

    The estimate starts from the mean log price of all sales and is refined by type, département,
    commune and type within the commune. A group with few sales moves it little, and one without
    earlier sales not at all.
    """
    learned = _plausible(_residential(cleaned)).where(F.col("year") < target_year)
    columns = ["type_local", "code_departement", "code_commune"]
    groups = learned.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln("prix_m2")).alias("total")).checkpoint(eager=True)
    sold = _residential(cleaned).where(F.col("year") == target_year).select(*DISPOSITION_KEY, "prix_m2", *columns)
    start = groups.agg(F.sum("total") / F.sum("n")).first()[0]
    if start is None:
        sold = sold.where("false")
    groups, sold = (df.withColumn("estimate", F.lit(start).cast("double")) for df in (groups, sold))
    for level in LEVELS:
        beyond = F.sum(F.col("total") - F.col("n") * F.col("estimate")) / (F.sum("n") + TRUST_FROM)
        moves = groups.groupBy(*[F.col(c).alias(f"of_{c}") for c in level]).agg(beyond.alias("move")).checkpoint(eager=True)
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in level]
        moved = F.col("estimate") + F.coalesce("move", F.lit(0.0))
        groups, sold = (df.join(moves, same, "left").withColumn("estimate", moved).drop("move", *[f"of_{c}" for c in level]) for df in (groups, sold))
    return sold.select(*DISPOSITION_KEY, "prix_m2", F.exp("estimate").alias("estimated_eur_m2"))
