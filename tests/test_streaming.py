import datetime as dt

from pyspark.sql import functions as F

from conftest import valid_sale
from starmart.operators.cleaning import clean_transactions
from starmart.plans import ingest as I
from starmart.schemas import MANIFEST_SCHEMA, REQUIRED_COLUMNS
from starmart.sources.extracts import parse_source
from starmart.streaming.cleaning import read_cleaned, read_monthly, start_cleaning, upsert_batch
from starmart.streaming.ingest import start_landing_ingest

HEADER = ",".join(REQUIRED_COLUMNS)


def _files(spark):
    """Landed files, made up for the tests, one extract delivered twice."""
    t = dt.datetime
    rows = [
        (1, "landing/a/extract_2022_dep75.csv.gz", 5, t(2023, 1, 2), HEADER),
        (2, "landing/a/extract_2023_dep75.csv.gz", 5, t(2023, 6, 1), HEADER),
        (3, "landing/b/extract_2022_dep75.csv.gz", 5, t(2024, 2, 1), HEADER),
        (4, "landing/b/extract_2023_dep13.csv.gz", 5, t(2024, 3, 1), HEADER),
    ]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def _lines(spark):
    rows = [
        valid_sale(id_mutation="m1", date_mutation="2022-03-01", file_id=1),
        valid_sale(id_mutation="m2", date_mutation="2022-04-01", file_id=1),
        valid_sale(id_mutation="m3", date_mutation="2023-02-01", file_id=2),
        valid_sale(id_mutation="m1", date_mutation="2022-02-15", file_id=2),
        valid_sale(id_mutation="m9", date_mutation="2022-01-01", file_id=3),
        valid_sale(id_mutation="m2", date_mutation="2021-12-01", code_departement="13", code_commune="13055", file_id=4),
        valid_sale(id_mutation="m4", date_mutation="2023-07-01", code_departement="13", code_commune="13055", file_id=4),
        valid_sale(id_mutation="m5", date_mutation=None, code_departement="13", file_id=4),
    ]
    cols = list(REQUIRED_COLUMNS) + ["file_id"]
    schema = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", file_id bigint"
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def _land(manifest, folder, ids):
    for i in ids:
        manifest.where(F.col("file_id") == i).coalesce(1).write.mode("append").parquet(folder)


def test_streams_survive_restarts_and_match_batch(spark, workdir):
    manifest, lines = _files(spark), _lines(spark)
    p = {k: f"{workdir}/{k}" for k in ("manifest", "raw", "ingest_ckpt", "cleaned", "monthly", "clean_ckpt")}
    for phase in ([1, 2], [3], [4]):
        _land(manifest, p["manifest"], phase)
        start_landing_ingest(spark, p["manifest"], lines, p["raw"], p["ingest_ckpt"]).awaitTermination()
        start_cleaning(spark, p["raw"], p["cleaned"], p["monthly"], p["clean_ckpt"], buckets=4, files_per_trigger=1).awaitTermination()
    start_landing_ingest(spark, p["manifest"], lines, p["raw"], p["ingest_ckpt"]).awaitTermination()
    start_cleaning(spark, p["raw"], p["cleaned"], p["monthly"], p["clean_ckpt"], buckets=4).awaitTermination()

    batch_raw = f"{workdir}/batch_raw"
    I.ingest(spark, manifest, lines, batch_raw)
    raw = I.read_raw_table(spark, p["raw"])
    assert sorted(map(tuple, raw.collect())) == sorted(map(tuple, I.read_raw_table(spark, batch_raw).collect()))
    assert sorted(r["file_path"] for r in raw.select("file_path").distinct().collect()) == [
        "landing/a/extract_2022_dep75.csv.gz",
        "landing/a/extract_2023_dep75.csv.gz",
        "landing/b/extract_2023_dep13.csv.gz",
    ]

    expected = clean_transactions(parse_source(raw))
    cleaned = read_cleaned(spark, p["cleaned"])
    assert sorted(map(tuple, cleaned.collect())) == sorted(map(tuple, expected.collect()))
    m1 = cleaned.where("id_mutation = 'm1'").collect()[0]
    assert m1["date_mutation"] == dt.date(2022, 2, 15)

    want = (
        expected.where(F.col("date_mutation").isNotNull())
        .groupBy("year", "month", "code_departement")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("valeur_fonciere").alias("total_eur"))
    )
    assert sorted(map(tuple, read_monthly(spark, p["monthly"]).collect())) == sorted(map(tuple, want.collect()))


def test_new_extract_leaves_other_years_files_alone(spark, workdir):
    def land(year, epoch):
        sales = [valid_sale(id_mutation=f"{year}-{k}", date_mutation=f"{year}-01-02") for k in range(20)]
        lines = spark.createDataFrame([tuple(s.values()) for s in sales], ", ".join(f"{c} string" for c in sales[0]))
        upsert_batch(spark, lines, f"{workdir}/cleaned", f"{workdir}/monthly", epoch, buckets=4)
        return set(spark.read.parquet(f"{workdir}/cleaned").inputFiles())

    first = land(2022, 0)
    both = land(2023, 1)
    assert first < both
    assert read_cleaned(spark, f"{workdir}/cleaned").count() == 40
