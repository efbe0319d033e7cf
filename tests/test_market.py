"""Market questions over sales made up for the tests, with values worked out by hand."""

import datetime as dt

from conftest import source_rows, valid_sale

from starmart.operators.cleaning import clean_transactions
from starmart.plans import market
from starmart.plans.warehouse import build_warehouse_from_lines
from starmart.sources.extracts import parse_source

LYON = {"code_departement": "69", "code_commune": "69123", "code_postal": "69001", "nom_commune": "Lyon"}
FLAT = {"type_local": "Appartement"}
SALES = [
    {"valeur_fonciere": "100000", "date_mutation": "2023-03-15"},  # 1,000 per m², a Wednesday
    {"valeur_fonciere": "200000", "date_mutation": "2023-03-18"},  # a Saturday
    {"valeur_fonciere": "400000", "date_mutation": "2023-4-1", **FLAT},  # a Saturday
    {"valeur_fonciere": "900000", "date_mutation": "2022-04-04", **FLAT},  # a Monday
    {"valeur_fonciere": "300000", "date_mutation": "2023-04-03", **LYON},  # Mondays
    {"valeur_fonciere": "300000", "date_mutation": "2023-04-03", **LYON},
    {"valeur_fonciere": "600000", "date_mutation": "2023-02-30", **LYON, **FLAT},  # no such day
    {"valeur_fonciere": "9000000", "date_mutation": "2023-04-03", **LYON},  # 90,000 per m² is an outlier
    {"valeur_fonciere": "500000", "code_departement": None, "code_commune": "99999", "type_local": "Dépendance", "surface_reelle_bati": None},
]


def warehouse(spark):
    return build_warehouse_from_lines(source_rows(spark, [valid_sale(id_mutation=f"2023-{k}", **sale) for k, sale in enumerate(SALES)]))


def values(df):
    return [tuple(r) for r in df.collect()]


def test_answers_worked_by_hand(spark):
    wh = warehouse(spark)
    assert values(market.avg_unit_price_by_region(wh))[:2] == [("Auvergne-Rhône-Alpes", 25500.0), ("Île-de-France", 4000.0)]
    assert [r[:3] for r in values(market.top_communes_by_median(wh))] == [("Lyon", 3000.0, 3), ("Paris 11e", 3000.0, 4)]
    assert sorted(values(market.price_by_residential_type(wh))) == [("Appartement", 3, 633333.0), ("Maison", 5, 1980000.0)]
    assert values(market.monthly_trend(wh, 2023)) == [(2023, 3, 3, 800000.0), (2023, 4, 4, 10000000.0)]
    assert sorted(values(market.weekend_effect(wh))) == [
        ("Appartement", False, 9000.0, 1), ("Appartement", True, 4000.0, 1), ("Maison", False, 24250.0, 4), ("Maison", True, 2000.0, 1),
    ]
    wh.release()


def test_a_question_builds_only_the_dimension_it_needs(spark):
    wh = warehouse(spark)
    market.top_communes_by_median(wh)
    assert set(wh._built) == {"dim_location"}
    wh.release()


def test_resales_worked_by_hand(spark):
    def sale(number, day, price, parcels, disposition="1"):
        row = valid_sale(id_mutation=number, date_mutation=day, valeur_fonciere=price, numero_disposition=disposition)
        return [(row, parcel) for parcel in parcels]

    sold = [
        *sale("a", "2020-01-01", "100000", ["P", "P", "Q"]),  # a repeated line, and two parcels for one price
        *sale("b", "2021-01-01", "100000", ["P"]),
        *sale("b", "2021-01-01", "50000", ["P"], disposition="2"),  # the same sale
        *sale("d", "2021-01-01", "300000", ["P"]),  # the same day: ordered by number
        *sale("e", "2022-01-01", "0", ["P"]),  # no price, so no sale
        *sale("f", "2022-13-01", "100000", ["Q"]),  # undated
    ]
    columns = ", ".join(f"{c} string" for c in [*sold[0][0], "id_parcelle"])
    lines = spark.createDataFrame([(*row.values(), parcel) for row, parcel in sold], columns)
    resold = market.repeat_sales(clean_transactions(parse_source(lines)), lines)
    d21 = dt.date(2021, 1, 1)
    assert sorted(values(resold)) == [
        ("P", "b", d21, 150000.0, "a", dt.date(2020, 1, 1), 100000.0, 1.5, 1, 2),
        ("P", "d", d21, 300000.0, "b", d21, 150000.0, 2.0, 1, 1),
    ]


def test_rows_added_between_two_calls_are_seen(spark, workdir):
    path = f"{workdir}/lines"
    source_rows(spark, [valid_sale()]).write.parquet(path)
    first = build_warehouse_from_lines(spark.read.parquet(path))
    assert first.fact_transactions.count() == 1
    source_rows(spark, [valid_sale(id_mutation="2023-2")]).write.mode("append").parquet(path)
    second = build_warehouse_from_lines(spark.read.parquet(path))
    assert second.fact_transactions.count() == 2
    first.release()
    assert second.fact_transactions.count() == 2
    second.release()
