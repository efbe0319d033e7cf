"""Price models and commune names against plain versions; stored warehouses that change in place."""

import math
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest
from conftest import source_rows, valid_sale
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.cleaning import clean_transactions
from starmart.plans import communes, increments, neighbourhood, price_models
from starmart.plans.warehouse import build_warehouse_from_lines, read_stored_fact, read_stored_table, write_warehouse
from starmart.sources.extracts import parse_source


def cleaned_sales(spark, sales):
    return clean_transactions(parse_source(source_rows(spark, [valid_sale(id_mutation=f"m{k}", **s) for k, s in enumerate(sales)])))


def dense_index(rows, base):
    """The index of each year by ordinary least squares with a column for every commune and year."""
    years, places = sorted({r["year"] for r in rows}), sorted({r["code_commune"] for r in rows})
    matrix = np.array([[math.log(r["surface_reelle_bati"])] + [r["code_commune"] == c for c in places] + [r["year"] == y for y in years] for r in rows], float)
    fit = np.linalg.lstsq(matrix, np.log([r["valeur_fonciere"] for r in rows]), rcond=None)[0]
    out = {}
    for y in years:
        contrast = np.zeros(matrix.shape[1])
        if base in years:
            contrast[1 + len(places) + years.index(y)] += 1
            contrast[1 + len(places) + years.index(base)] -= 1
        told = base in years and np.linalg.matrix_rank(np.vstack([matrix, contrast])) == np.linalg.matrix_rank(matrix)
        out[y] = 100 * math.exp(contrast @ fit) if told else None
    return out


@pytest.mark.parametrize("same_area", [False, True])
def test_index_equals_a_dense_solver(spark, same_area):
    """Houses of 2019 stand in a commune of their own, so nothing links that year; flats lack the base year."""
    pick = np.random.default_rng(5)
    sales = []
    for k in range(120):
        year = 2019 + k % 5
        place = "09" if year == 2019 else f"0{pick.integers(1, 5)}"
        area = 80 if same_area else pick.integers(20, 200)
        sales.append({"date_mutation": f"{year}-05-01", "code_commune": place, "surface_reelle_bati": str(area), "valeur_fonciere": str(int(area * pick.integers(900, 9000)))})
    sales += [{"type_local": "Appartement", "date_mutation": f"20{y}-05-01"} for y in (20, 21, 21)]
    cleaned = cleaned_sales(spark, sales)
    found = {(r["type_local"], r["year"]): r for r in price_models.quality_adjusted_price_index(cleaned).collect()}
    for kind in ("Maison", "Appartement"):
        rows = [r for r in cleaned.collect() if r["type_local"] == kind]
        for year, index in dense_index(rows, 2023).items():
            row = found.pop((kind, year))
            assert row["sales"] == sum(r["year"] == year for r in rows)
            assert row["price_index"] == (None if index is None else pytest.approx(index, rel=1e-6))
    assert not found
    assert price_models.quality_adjusted_price_index(cleaned.where("false")).count() == 0


def test_estimates_beat_departement_medians_and_know_no_later_price(spark, data_root):
    cleaned = jobs.clean_transactions(spark, f"{data_root}/odd").toPandas()
    cleaned = cleaned[cleaned.type_local.isin(["Maison", "Appartement"])]
    found = jobs.price_estimates(spark, f"{data_root}/odd").toPandas()
    assert len(found) == (cleaned.year == 2024).sum() and (found.estimated_eur_m2 > 0).all()
    learnt = cleaned[(cleaned.year < 2024) & cleaned.prix_m2.between(100, 50_000)]
    medians = learnt.groupby(["code_departement", "type_local"]).prix_m2.median().rename("baseline").reset_index()
    both = cleaned[cleaned.prix_m2.between(100, 50_000)].merge(found, on=["id_mutation", "numero_disposition", "prix_m2"]).merge(medians)
    error = [((both[c] - both.prix_m2).abs() / both.prix_m2).median() for c in ("estimated_eur_m2", "baseline")]
    assert len(both) >= 1000 and error[0] <= 0.9 * error[1]

    sales = [{"date_mutation": "2023-01-05"}, {"date_mutation": "2024-01-05", "code_commune": "x", "code_departement": None}]
    for price in ("200000", "9000"):
        rows = price_models.price_estimates(cleaned_sales(spark, [sales[0], sales[1] | {"valeur_fonciere": price}])).collect()
        assert [r["estimated_eur_m2"] for r in rows] == [pytest.approx(2000)]
    assert price_models.price_estimates(cleaned_sales(spark, sales[1:])).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [last := i] + [last := min(row[j] + 1, last + 1, row[j - 1] + (x != y)) for j, y in enumerate(b, 1)]
    return row[-1]


def test_commune_names_match_a_comparison_of_all_pairs(spark):
    names = ["", "A", "É", "Éa", "Aé", "Lyon", "Lyom", "lyon", " Lyon ", "Lyno", "Saint-Élan", "aint-Élan", "Saint-Elan", "Saint-Éla", "\U0001f600yon", None]
    rows = [valid_sale(nom_commune=n, code_commune=str(k // 2)) for k, n in enumerate(names)] + [valid_sale(nom_commune="Lyon", code_commune="3")]
    found = communes.commune_name_matches(source_rows(spark, rows)).collect()
    known = names[:-1]
    assert sorted((r["name_a"], r["name_b"], r["edits"]) for r in found) == sorted((a, b, edits(a, b)) for a in known for b in known if a < b and edits(a, b) <= 2)
    lyon = next(r for r in found if (r["name_a"], r["name_b"]) == ("Lyom", "Lyon"))
    assert (lyon["lines_a"], lyon["lines_b"], lyon["shared_communes"]) == (1, 2, 1)


def test_comparables_in_crowded_cells_and_across_the_date_line(spark, monkeypatch):
    monkeypatch.setattr(neighbourhood, "SALES_AT_ONCE", 3)
    places = [(179.999, 0.0), (-179.999, 0.0), (10.0, 89.9999), (-170.0, 89.9999), *[(2.0 + k * 1e-4, 48.0) for k in range(20)]]
    sales = [valid_sale(id_mutation=f"m{k}", date_mutation="2023-01-01" if k % 2 else "2023-06-01") for k in range(len(places))]
    lines = source_rows(spark, sales)
    at = spark.createDataFrame([(f"m{k}", str(x), str(y)) for k, (x, y) in enumerate(places)], "id_mutation string, longitude string, latitude string")
    lines = lines.join(at, "id_mutation")
    found = {r["id_mutation"]: r["comparables"] for r in neighbourhood.comparable_sales(clean_transactions(parse_source(lines)), lines).collect()}
    assert found == {f"m{k}": 0 if k % 2 else 1 if k < 4 else 10 for k in range(len(places))}


def test_comparables_of_crowded_places_are_no_rows(spark, monkeypatch):
    """Sales close together (made up), some of one mutation at different times: as by comparing all, and without joining sales to sales."""
    monkeypatch.setattr(neighbourhood, "FEW_SALES", 10)
    rows = [(f"m{k // 3}" if k % 5 else f"s{k}", k, date(2021, 1, 1) + timedelta(k * 37 % 900), 1000 + k * 7919 % 3000, k * 31 % 97 * 2e-4, k * 17 % 89 * 2e-4) for k in range(300)]
    keys = "id_mutation string, numero_disposition int"
    cleaned = spark.createDataFrame([(*r[:4], "Maison", "01") for r in rows], f"{keys}, date_mutation date, prix_m2 bigint, type_local string, code_commune string")
    lines = spark.createDataFrame([(r[0], str(r[1]), str(r[4]), str(r[5])) for r in rows], "id_mutation string, numero_disposition string, longitude string, latitude string")
    found = neighbourhood.comparable_sales(cleaned, lines)
    expected = {}
    for mutation, k, day, _, lon, lat in rows:
        near = [r[3] for r in rows if r[0] != mutation and 1 <= (day - r[2]).days <= 365 and math.dist((lon, lat), r[4:]) * math.pi / 180 * 6_371_000 <= 500]
        expected[k] = (len(near), median(near) if near else None)
    assert {r["numero_disposition"]: (r["comparables"], r["comparable_eur_m2"]) for r in found.collect()} == expected
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_dimensions_are_stored_as_built(spark, data_root):
    rows = jobs.dimension_roundtrip(spark, f"{data_root}/odd").collect()
    assert [tuple(r)[:3] + tuple(r)[4:] for r in rows] == [(n, 1, "zstd", 0, 0) for n in ("dim_date", "dim_location", "dim_property_type")]


def test_a_changed_sale_rewrites_only_its_partitions(spark, workdir):
    """A sale moves to another year and leaves its partition empty; a second run finds nothing to do."""
    old = [valid_sale(), valid_sale(id_mutation="b", date_mutation="2022-01-01"), valid_sale(id_mutation="c", date_mutation="2020-01-01")]
    wh = build_warehouse_from_lines(source_rows(spark, old))
    write_warehouse(wh, workdir)
    files = {r["id_mutation"]: r["file"] for r in read_stored_table(spark, workdir, "fact_transactions").select("id_mutation", F.input_file_name().alias("file")).collect()}
    new = [old[0], valid_sale(id_mutation="b", date_mutation="2024-01-01", code_commune="01", type_local="Appartement"), old[2]]
    lines = source_rows(spark, new)
    touched = lines.where("id_mutation IN ('b', 'c')")
    changed = increments.update_warehouse(spark, lines, touched, workdir)
    assert sorted(r["year"] for r in changed) == [2022, 2024]
    stored = read_stored_table(spark, workdir, "fact_transactions").withColumn("file", F.input_file_name())
    after = {r["id_mutation"]: r for r in stored.collect()}
    assert len(after) == stored.count() == 3
    assert all(after[k]["file"] == f for k, f in files.items() if k != "b")
    assert (after["b"]["year"], after["b"]["date_sk"], after["b"]["location_sk"], after["b"]["property_type_sk"]) == (2024, 20240101, 2, 2)
    days = read_stored_table(spark, workdir, "dim_date").agg(F.count("*"), F.countDistinct("date_sk"), F.min("date_sk"), F.max("date_sk")).first()
    assert tuple(days) == (1462, 1462, 20200101, 20240101)
    assert increments.update_warehouse(spark, lines, touched, workdir) == []
    assert increments.update_warehouse(spark, lines.where("id_mutation != 'c'"), touched, workdir)[0]["year"] == 2020
    assert read_stored_fact(spark, workdir).count() == 2
