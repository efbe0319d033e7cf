"""Reports over source lines, on a few lines made up for the tests."""

from pyspark.sql import Row

from conftest import source_rows, valid_sale
from starmart.plans import increments, quality


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_large_dispositions_tell_files_apart_for_large_ones_only(spark):
    rows = [valid_sale(id_mutation=None, file_id=k % 2, type_local=[None, "Maison", "Appartement"][k % 3]) for k in range(6)]
    rows += [valid_sale(numero_disposition=None)] * 5 + [valid_sale()] * 4
    found = quality.large_dispositions(source_rows(spark, rows), min_lines=5)
    assert {tuple(r) for r in found.collect()} == {(None, 1, 6, 2, 2), ("2023-000000001", None, 5, 1, 1)}
    assert "LeftSemi" in plan(found)


def test_repeated_lines_are_found_by_digest(spark):
    rows = [valid_sale(nom_commune=c) for c in (None, "", "-", "Lyon", "Lyon", None)] + [valid_sale(file_id=2)]
    manifest = spark.createDataFrame([(1, "a"), (2, "b")], "file_id bigint, file_path string")
    found = quality.raw_line_duplicates(source_rows(spark, rows), manifest)
    assert [tuple(r) for r in found.collect()] == [(1, "a", 6, 4, 2)]
    grouped = [line for line in plan(found).splitlines() if "Aggregate" in line]
    assert grouped and not any("nom_commune" in line.split("], [")[0] for line in grouped)


def test_thousands_of_partitions_make_a_flat_filter(spark):
    partitions = [Row(year=2000 + k % 20, code_departement=str(k) if k > 20 else None) for k in range(5000)]
    facts = spark.createDataFrame([(2000, None), (2001, "21"), (2002, "21"), (None, None), (1999, "40")], "year int, code_departement string")
    assert {tuple(r) for r in facts.where(increments.in_partitions(partitions)).collect()} == {(2000, None), (2001, "21")}
