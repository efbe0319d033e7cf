import datetime as dt

from conftest import source_rows, valid_sale
from starmart.operators.cleaning import clean_transactions
from starmart.sources.extracts import parse_source


def _clean(spark, rows):
    return clean_transactions(parse_source(source_rows(spark, rows)))


def _ids(df):
    return sorted(r["id_mutation"] for r in df.collect())


def test_price_rule(spark):
    rows = [valid_sale(id_mutation=f"p{i}", valeur_fonciere=v) for i, v in enumerate(["0", "-1", None, "NaN", "inf", "185000,50", "1"])]
    assert _ids(_clean(spark, rows)) == ["p6"]


def test_residential_area_rule(spark):
    rows = [
        valid_sale(id_mutation="house-empty", surface_reelle_bati=None),
        valid_sale(id_mutation="house-zero", surface_reelle_bati="0"),
        valid_sale(id_mutation="house-neg", surface_reelle_bati="-5"),
        valid_sale(id_mutation="flat-ok", type_local="Appartement", surface_reelle_bati="40"),
        valid_sale(id_mutation="outbuilding-empty", type_local="Dépendance", surface_reelle_bati=None),
        valid_sale(id_mutation="outbuilding-zero", type_local="Dépendance", surface_reelle_bati="0"),
        valid_sale(id_mutation="untyped-empty", type_local=None, surface_reelle_bati=None),
        valid_sale(id_mutation="untyped-area", type_local=None, surface_reelle_bati="30"),
        valid_sale(id_mutation="odd-spelling", type_local="maison", surface_reelle_bati=None),
    ]
    got = {r["id_mutation"]: r for r in _clean(spark, rows).collect()}
    assert sorted(got) == ["flat-ok", "odd-spelling", "outbuilding-empty", "outbuilding-zero", "untyped-area"]
    assert got["outbuilding-zero"]["prix_m2"] is None and got["outbuilding-empty"]["prix_m2"] is None


def test_dedupe_keeps_first_row_in_order(spark):
    rows = [valid_sale(surface_reelle_bati="100"), valid_sale(surface_reelle_bati="40")]
    out = _clean(spark, rows).collect()
    assert len(out) == 1 and out[0]["surface_reelle_bati"] == 40.0


def test_dedupe_after_filters(spark):
    rows = [valid_sale(valeur_fonciere="0", date_mutation="2023-01-01"), valid_sale(valeur_fonciere="200000")]
    out = _clean(spark, rows).collect()
    assert len(out) == 1 and out[0]["valeur_fonciere"] == 200000.0


def test_dedupe_nulls_sort_last_and_null_number_is_a_key(spark):
    rows = [
        valid_sale(date_mutation=None, nature_mutation="Echange"),
        valid_sale(date_mutation="2023-05-01", nature_mutation="Vente"),
        valid_sale(numero_disposition="x", nature_mutation="A"),
        valid_sale(numero_disposition="y", nature_mutation="B"),
    ]
    out = sorted(_clean(spark, rows).collect(), key=lambda r: (r["numero_disposition"] is None, r["numero_disposition"]))
    assert len(out) == 2
    assert out[0]["date_mutation"] == dt.date(2023, 5, 1)
    assert out[1]["numero_disposition"] is None and out[1]["nature_mutation"] == "A"


def test_leading_zero_disposition_is_the_same_key(spark):
    rows = [valid_sale(numero_disposition="000001", surface_reelle_bati="90"), valid_sale(numero_disposition="1")]
    assert _clean(spark, rows).count() == 1


def test_unit_price_rounds_half_to_even(spark):
    rows = [
        valid_sale(id_mutation="a", valeur_fonciere="5", surface_reelle_bati="2"),
        valid_sale(id_mutation="b", valeur_fonciere="7", surface_reelle_bati="2"),
        valid_sale(id_mutation="c", type_local="Dépendance", valeur_fonciere="100", surface_reelle_bati="-4"),
    ]
    got = {r["id_mutation"]: r["prix_m2"] for r in _clean(spark, rows).collect()}
    assert got == {"a": 2, "b": 4, "c": -25}


def test_dates_and_derived_columns(spark):
    rows = [
        valid_sale(id_mutation="bad", date_mutation="2023-02-30"),
        valid_sale(id_mutation="short", date_mutation="2023-1-5"),
    ]
    got = {r["id_mutation"]: r for r in _clean(spark, rows).collect()}
    assert got["bad"]["date_mutation"] is None and got["bad"]["year"] is None and got["bad"]["month"] is None
    assert got["short"]["date_mutation"] == dt.date(2023, 1, 5) and got["short"]["year"] == 2023 and got["short"]["month"] == 1


def test_result_does_not_depend_on_input_partitioning(spark, data_root):
    from starmart.sources.tables import read_mutation_lines

    lines = read_mutation_lines(spark, f"{data_root}/odd")
    a = clean_transactions(parse_source(lines))
    b = clean_transactions(parse_source(lines.repartition(13).sortWithinPartitions("id_parcelle")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
