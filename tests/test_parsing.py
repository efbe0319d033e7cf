import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import source_rows, valid_sale
from starmart.functions.parsing import lenient_date, lenient_double, lenient_int
from starmart.sources.extracts import MissingColumnsError, parse_source, select_source, type_source


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_integer_rule(spark):
    values = ["+5", "-0", "000002", "1.5", "99999999999", "oops", None, "42", "1e2"]
    got = [r[0] for r in _one_column(spark, values).select(lenient_int(F.col("t"))).collect()]
    assert got == [5, 0, 2, None, None, None, None, 42, None]


def test_double_rule(spark):
    values = ["185000", "185000.5", "185000,50", "NaN", "inf", "-inf", "Infinity", "1d", "1e400", "1e2", ".5", "-3", "1.", None]
    got = [r[0] for r in _one_column(spark, values).select(lenient_double(F.col("t"))).collect()]
    assert got == [185000.0, 185000.5, None, None, None, None, None, None, None, 100.0, 0.5, -3.0, 1.0, None]


def test_date_rule(spark):
    values = ["2023-1-5", "2023-01-05", "2023-02-30", "15/03/2023", None, "2024-02-29", "2023-13-01", "23-01-05"]
    got = [r[0] for r in _one_column(spark, values).select(lenient_date(F.col("t"))).collect()]
    d = dt.date
    assert got == [d(2023, 1, 5), d(2023, 1, 5), None, None, None, d(2024, 2, 29), None, None]


def test_malformed_cell_keeps_row(spark):
    df = type_source(source_rows(spark, [valid_sale(nombre_pieces_principales="oops")]))
    rows = df.collect()
    assert len(rows) == 1 and rows[0]["nombre_pieces_principales"] is None


def test_strict_mode_fails_on_malformed_cell(spark):
    df = parse_source(source_rows(spark, [valid_sale(nombre_pieces_principales="oops")]), strict=True)
    with pytest.raises(PySparkException, match="malformed integer in nombre_pieces_principales"):
        df.collect()


def test_strict_mode_passes_clean_rows(spark):
    df = parse_source(source_rows(spark, [valid_sale(), valid_sale(valeur_fonciere=None)]), strict=True)
    assert df.count() == 2


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("x", "y")], "a string, b string")
    with pytest.raises(MissingColumnsError) as err:
        select_source(df)
    assert err.value.missing[:2] == ["id_mutation", "date_mutation"]
    assert len(err.value.missing) == 12


def test_source_projection_order(spark):
    df = select_source(source_rows(spark, [valid_sale()]).select("file_id", *reversed(source_rows(spark, []).columns[:-1])))
    assert df.columns[0] == "id_mutation" and df.columns[-1] == "nombre_pieces_principales"


def test_year_zero_is_no_date(spark):
    rows = parse_source(source_rows(spark, [valid_sale(date_mutation="0000-01-01")])).collect()
    assert rows[0]["date_mutation"] is None


@pytest.mark.parametrize("cell", [{"date_mutation": "2023-02-30"}, {"nombre_pieces_principales": "oops"}])
def test_strict_mode_fails_even_if_the_column_is_not_read(spark, cell):
    with pytest.raises(Exception, match="malformed (date|integer) in"):
        parse_source(source_rows(spark, [valid_sale(**cell)]), strict=True).count()
