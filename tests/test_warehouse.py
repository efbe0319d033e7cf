import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import source_rows, valid_sale
from starmart.operators.keys import assign_dense_key
from starmart.plans import warehouse as W
from starmart.schemas import DIM_DATE_SCHEMA
from starmart.sources.extracts import MissingColumnsError, parse_source
from starmart.sources.tables import read_mutation_lines


def _build(spark, rows, regions=None):
    return W.build_warehouse(parse_source(source_rows(spark, rows)), regions)


def test_calendar_has_no_gaps_and_iso_weekdays(spark):
    wh = _build(spark, [valid_sale(id_mutation="a", date_mutation="2024-02-28"), valid_sale(id_mutation="b", date_mutation="2024-03-01")])
    days = wh.dim_date.orderBy("date_sk").collect()
    assert [r["date_sk"] for r in days] == [20240228, 20240229, 20240301]
    wh = _build(spark, [valid_sale(date_mutation="2023-01-01")])
    (day,) = wh.dim_date.collect()
    assert (day["date_sk"], day["day_of_week"], day["is_weekend"], day["quarter"], day["day_of_month"]) == (20230101, 7, True, 1, 1)


def test_calendar_empty_without_dates(spark):
    for rows in ([], [valid_sale(date_mutation="bad"), valid_sale(id_mutation="x", date_mutation=None)]):
        wh = _build(spark, rows)
        assert wh.dim_date.count() == 0
        assert [(f.name, f.dataType) for f in wh.dim_date.schema.fields] == [(f.name, f.dataType) for f in DIM_DATE_SCHEMA.fields]


def test_two_spellings_give_one_member(spark):
    rows = [
        valid_sale(id_mutation="a", nom_commune="PARIS 11E"),
        valid_sale(id_mutation="b", nom_commune="Paris 11e"),
        valid_sale(id_mutation="c", nom_commune="Paris 11e "),
    ]
    wh = _build(spark, rows)
    (member,) = wh.dim_location.collect()
    assert member["nom_commune"] == "PARIS 11E" and member["location_sk"] == 1
    assert wh.fact_transactions.count() == 3
    assert wh.fact_transactions.where(F.col("location_sk") == 1).count() == 3


def test_missing_postcode_member_and_null_key(spark):
    wh = _build(spark, [valid_sale(code_postal=None)])
    (member,) = wh.dim_location.collect()
    assert member["code_postal"] is None
    (fact,) = wh.fact_transactions.collect()
    assert fact["location_sk"] is None


def test_default_and_custom_regions(spark):
    rows = [
        valid_sale(id_mutation="a", code_commune="06088", code_departement="06"),
        valid_sale(id_mutation="b", code_commune="2A004", code_departement="2A"),
        valid_sale(id_mutation="c", code_commune="99999", code_departement=None),
    ]
    got = {r["code_commune"]: r["region"] for r in _build(spark, rows).dim_location.collect()}
    assert got == {"06088": "Provence-Alpes-Côte d'Azur", "2A004": "Other", "99999": None}
    regions = spark.createDataFrame([("2A", "Corse"), ("2A", "Corse"), ("06", "PACA")], "code_departement string, region_name string")
    wh = _build(spark, rows, regions)
    got = {r["code_commune"]: r["region"] for r in wh.dim_location.collect()}
    assert got == {"06088": "PACA", "2A004": "Corse", "99999": None}
    assert wh.fact_transactions.count() == 3


def test_property_types_exact_labels(spark):
    rows = [valid_sale(id_mutation=str(i), type_local=t, surface_reelle_bati="50") for i, t in enumerate(["Maison", "maison", "Maison ", "Appartement", None])]
    got = [(r["property_type_sk"], r["type_local"], r["is_residential"]) for r in _build(spark, rows).dim_property_type.orderBy("property_type_sk").collect()]
    assert got == [(1, "Appartement", True), (2, "Maison", True), (3, "Maison ", False), (4, "maison", False)]


def test_dense_key_matches_sorted_order(spark):
    values = [("b", "2"), ("a", None), (None, "1"), ("a", "1"), ("é", "0"), ("Z", "9"), (None, None)]
    df = spark.createDataFrame(values * 1, "k1 string, k2 string").repartition(5)
    keyed, n = assign_dense_key(df, ("k1", "k2"), "sk")
    got = sorted((r["sk"], r["k1"], r["k2"]) for r in keyed.collect())

    def order(v):
        return tuple((x is not None, x or "") for x in v)

    expected = [(i + 1, *v) for i, v in enumerate(sorted(values, key=order))]
    assert n == len(values) and got == expected
    again, _ = assign_dense_key(df.repartition(2), ("k1", "k2"), "sk")
    assert sorted((r["sk"], r["k1"], r["k2"]) for r in again.collect()) == expected


def test_fact_keeps_every_cleaned_row(spark, data_root):
    from starmart.sources.tables import read_mutation_lines

    wh = W.build_warehouse_from_lines(read_mutation_lines(spark, f"{data_root}/odd"))
    assert wh.fact_transactions.count() == wh.cleaned.count()
    keys = wh.fact_transactions.groupBy("id_mutation", "numero_disposition").count().where("count > 1")
    assert keys.count() == 0


def test_fact_plan_broadcasts_dimensions(spark, data_root):
    from starmart.sources.tables import read_mutation_lines

    wh = W.build_warehouse_from_lines(read_mutation_lines(spark, f"{data_root}/sf0.001"))
    plan = wh.fact_transactions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_store_and_read_back(spark, workdir):
    rows = [
        valid_sale(id_mutation="a", code_commune="06088", code_departement="06"),
        valid_sale(id_mutation="b", date_mutation="bad"),
        valid_sale(id_mutation="c", code_departement=None),
    ]
    wh = _build(spark, rows)
    W.write_warehouse(wh, workdir)
    fact = W.read_stored_fact(spark, workdir)
    got = {r["id_mutation"]: (r["year"], r["code_departement"]) for r in fact.collect()}
    assert got == {"a": (2023, "06"), "b": (None, "75"), "c": (2023, None)}
    assert dict(fact.dtypes)["code_departement"] == "string" and dict(fact.dtypes)["year"] == "int"
    counts = {r["table_name"]: r["row_count"] for r in W.stored_row_counts(spark, workdir).collect()}
    assert counts == {"dim_date": 1, "dim_location": 2, "dim_property_type": 1, "fact_transactions": 3}
    for name in W.DIMENSIONS:
        files = [f for f in W.read_stored_table(spark, workdir, name).inputFiles()]
        assert len(files) == 1 and files[0].endswith(".zstd.parquet")


def test_rewrite_replaces_the_whole_fact(spark, workdir):
    W.write_warehouse(_build(spark, [valid_sale(id_mutation="a", date_mutation="2020-01-01")]), workdir)
    W.write_warehouse(_build(spark, [valid_sale(id_mutation="b", date_mutation="2023-01-01")]), workdir)
    assert [r["id_mutation"] for r in W.read_stored_fact(spark, workdir).collect()] == ["b"]


def test_partition_slice_prunes(spark, workdir):
    rows = [valid_sale(id_mutation="a"), valid_sale(id_mutation="b", code_departement="13", code_commune="13055")]
    W.write_warehouse(_build(spark, rows), workdir)
    sliced = W.read_stored_fact(spark, workdir).where((F.col("year") == 2023) & (F.col("code_departement") == "75"))
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(code_departement#" in plan
    assert [r["id_mutation"] for r in sliced.collect()] == ["a"]


def test_views_register_and_fail_when_empty(spark, workdir):
    W.write_warehouse(_build(spark, [valid_sale()]), workdir)
    assert sorted(W.register_views(spark, workdir)) == sorted(W.TABLES)
    (row,) = spark.sql("SELECT count(*) AS n, min(departement) AS d FROM fact_transactions JOIN dim_location USING (location_sk)").collect()
    assert (row["n"], row["d"]) == (1, "75")
    with pytest.raises(RuntimeError):
        W.register_views(spark, f"{workdir}/nothing-here")


def test_second_build_leaves_identical_tables(spark, data_root, workdir):
    from starmart.sources.tables import read_mutation_lines

    lines = read_mutation_lines(spark, f"{data_root}/odd")
    W.write_warehouse(W.build_warehouse_from_lines(lines), workdir)
    first = {n: sorted(map(tuple, W.read_stored_table(spark, workdir, n).collect()), key=repr) for n in W.TABLES}
    W.write_warehouse(W.build_warehouse_from_lines(lines.repartition(3)), workdir)
    second = {n: sorted(map(tuple, W.read_stored_table(spark, workdir, n).collect()), key=repr) for n in W.TABLES}
    assert first == second


def test_lookup_without_broadcast_gives_the_same_fact(spark, data_root, monkeypatch):
    from starmart.operators import keys
    from starmart.sources.tables import read_mutation_lines

    lines = read_mutation_lines(spark, f"{data_root}/odd")
    broadcast_fact = W.build_warehouse_from_lines(lines).fact_transactions
    want = sorted(map(tuple, broadcast_fact.collect()), key=repr)
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = W.build_warehouse_from_lines(lines).fact_transactions
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, shuffled.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert got == want


def test_part_file_without_a_required_column_fails(spark, workdir):
    lines = source_rows(spark, [valid_sale()])
    lines.write.parquet(f"{workdir}/mutation_lines.parquet")
    assert read_mutation_lines(spark, workdir).count() == 1
    lines.drop("type_local", "code_postal").write.mode("append").parquet(f"{workdir}/mutation_lines.parquet")
    with pytest.raises(MissingColumnsError, match="code_postal, type_local"):
        read_mutation_lines(spark, workdir)
