import random

import pytest

from starmart.plans.price_sketches import price_levels, read_summaries, rolling_price_levels, store_summaries

FACT = "id_mutation string, prix_m2 bigint, year int, code_departement string"


def check_deciles(row, prices):
    """Each decile's rank is right within one percent."""
    assert row["priced"] == len(prices)
    if not prices:
        assert row["deciles"] is None
        return
    assert row["deciles"] == sorted(row["deciles"]) and set(row["deciles"]) <= set(prices)
    for k, v in enumerate(row["deciles"], 1):
        assert sum(p <= v for p in prices) >= (k / 10 - 0.01) * len(prices)
        assert sum(p >= v for p in prices) >= (1 - k / 10 - 0.01) * len(prices)


def test_rolling_levels_match_the_facts(spark, workdir):
    rng = random.Random(3)
    places = [(2020, "75"), (2021, "75"), (2022, "75"), (2024, "75"), (2021, None), (2022, "2A"), (None, "75")]
    rows = [(f"m{rng.randrange(9000)}", rng.choice([None, rng.randrange(100, 9000)]), *rng.choice(places)) for _ in range(40_000)]
    rows += [("only", None, 2022, "06"), ("one", 5000, 2023, "06")]
    store_summaries(spark.createDataFrame(rows, FACT), workdir)
    got = {(r["code_departement"], r["year"]): r for r in rolling_price_levels(read_summaries(spark, workdir)).collect()}
    assert set(got) == {(d, y) for *_, y, d in rows if y is not None}
    for (place, year), row in got.items():
        covered = [r for r in rows if r[3] == place and r[2] is not None and year - 3 < r[2] <= year]
        assert row["facts"] == len(covered)
        assert row["approx_mutations"] == pytest.approx(len({r[0] for r in covered}), rel=0.05)
        check_deciles(row, [r[1] for r in covered if r[1] is not None])


def test_refresh_replaces_only_its_own_summary(spark, workdir):
    store_summaries(spark.createDataFrame([("a", 1000, 2021, "75"), ("b", 2000, 2022, "75")], FACT), workdir)
    store_summaries(spark.createDataFrame([("c", 3000, 2022, "75"), ("d", 4000, 2022, "75")], FACT), workdir)
    stored = read_summaries(spark, workdir)
    assert sorted((r["year"], r["facts"]) for r in stored.collect()) == [(2021, 1), (2022, 2)]
    (total,) = price_levels(stored).collect()
    assert (total["facts"], total["approx_mutations"], total["deciles"][4]) == (3, 3, 3000.0)


def test_no_facts(spark, workdir):
    store_summaries(spark.createDataFrame([], FACT), workdir)
    assert rolling_price_levels(read_summaries(spark, workdir)).count() == 0
