import datetime as dt
import gzip
import os
import zlib

import pytest
from pyspark.sql import functions as F

from conftest import valid_sale
from starmart.plans import ingest as I
from starmart.schemas import MANIFEST_SCHEMA, REQUIRED_COLUMNS
from starmart.sources.csv import read_headers, scan_csv, scan_csv_paths, scan_records
from starmart.sources.extracts import MissingColumnsError
from starmart.sources.landing import accepted_files, chosen_files, files_missing_columns, scan_landing_zone

HEADER = ",".join(REQUIRED_COLUMNS)
EXTRA_HEADER = ",".join(["lot1_surface_carrez", *reversed(REQUIRED_COLUMNS), "latitude"])
SHORT_HEADER = ",".join(c for c in REQUIRED_COLUMNS if c != "type_local")


def manifest(spark, rows):
    """Landed files, made up for the tests: (file_id, path, size, landed at, header)."""
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def _t(day):
    return dt.datetime(2024, 1, day, 8, 0)


MANIFEST_ROWS = [
    (1, "landing/feed00/2024-01-01/extract_2023_dep75.csv.gz", 10, _t(1), HEADER),
    (2, "landing/feed01/2024-01-05/extract_2023_dep75.csv.gz", 10, _t(5), HEADER),
    (3, "landing/feed00/2024-01-02/extract_2023_dep13.csv.gz.part", 10, _t(2), HEADER),
    (4, "landing/feed00/2024-01-03/extract_2023_dep13.csv.gz", 0, _t(3), None),
    (5, "landing/feed00/2024-01-04/extract_2023_dep13.csv.gz", 10, _t(4), EXTRA_HEADER),
    (6, "landing/feed00/2024-01-04/extract_2023_dep06.csv.gz", 10, _t(4), SHORT_HEADER),
    (7, "landing/feed00/2024-01-04/extract_2023_dep2a.csv.gz", 10, _t(4), HEADER),
    (8, "landing/feed00/2024-01-06/extract_2023_dep13.csv.gz", 10, _t(6), HEADER),
]


def lines_for(spark, file_ids):
    rows = []
    for fid in file_ids:
        for i in range(3):
            r = valid_sale(id_mutation=f"2023-{fid:03d}{i:06d}")
            rows.append(tuple(r[c] for c in REQUIRED_COLUMNS) + (fid,))
    rows.append(rows[0])
    schema = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", file_id bigint"
    return spark.createDataFrame(rows, schema)


def test_acceptance_rules(spark):
    m = manifest(spark, MANIFEST_ROWS)
    assert sorted(r["file_id"] for r in accepted_files(m).collect()) == [1, 2, 5, 8]
    chosen = {(r["extract_year"], r["extract_departement"]): r["file_id"] for r in chosen_files(accepted_files(m)).collect()}
    assert chosen == {(2023, "75"): 1, (2023, "13"): 5}
    (missing,) = files_missing_columns(m).collect()
    assert missing["file_id"] == 6 and missing["missing_columns"] == ["type_local"]


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_once_per_extract_and_idempotent(spark, workdir):
    m = manifest(spark, MANIFEST_ROWS)
    lines = lines_for(spark, range(1, 9))
    raw = f"{workdir}/raw"
    assert I.ingest(spark, m, lines, raw) == 2
    first = _table(I.read_raw_table(spark, raw))
    assert len(first) == 7 and {r[-1] for r in first} == {MANIFEST_ROWS[0][1], MANIFEST_ROWS[4][1]}
    assert I.ingest(spark, m, lines, raw) == 0
    assert _table(I.read_raw_table(spark, raw)) == first


def test_ingest_in_batches_by_landing_time(spark, workdir):
    m = manifest(spark, MANIFEST_ROWS)
    lines = lines_for(spark, range(1, 9))
    raw = f"{workdir}/raw"
    for cut in (_t(2), _t(5), _t(9)):
        I.ingest(spark, m.where(F.col("modified_at") < cut), lines, raw)
    whole = f"{workdir}/whole"
    I.ingest(spark, m, lines, whole)
    assert _table(I.read_raw_table(spark, raw)) == _table(I.read_raw_table(spark, whole))


def _write(path, text, compress):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as f:
        f.write(data)


def _csv_line(header, row):
    cells = []
    for c in header.split(","):
        v = row.get(c)
        if v is None:
            cells.append("")
        elif any(ch in v for ch in ',"'):
            cells.append('"' + v.replace('"', '""') + '"')
        else:
            cells.append(v)
    return ",".join(cells)


def test_scan_binds_columns_by_name(spark, workdir):
    a = valid_sale(nom_commune='Saint-Jean, "le Vieux"', id_mutation="a")
    b = valid_sale(id_mutation="b", code_postal=None, surface_reelle_bati="55.5")
    files = []
    for i, (header, compress) in enumerate([(HEADER, False), (EXTRA_HEADER, True), (EXTRA_HEADER, False)]):
        path = f"{workdir}/f{i}.csv" + (".gz" if compress else "")
        extra = dict(a, lot1_surface_carrez="12,5", latitude="48.1")
        _write(path, "\n".join([header, _csv_line(header, extra), _csv_line(header, b)]) + "\n", compress)
        files.append((path, header))
    got = scan_csv(spark, files).collect()
    assert len(got) == 6
    want_a = tuple(a[c] for c in REQUIRED_COLUMNS)
    want_b = tuple(b[c] for c in REQUIRED_COLUMNS)
    assert sorted(tuple(r) for r in got) == sorted([want_a, want_b] * 3)


def test_scan_fails_naming_missing_columns(spark, workdir):
    path = f"{workdir}/short.csv"
    _write(path, SHORT_HEADER + "\n", False)
    with pytest.raises(MissingColumnsError, match="type_local"):
        scan_csv(spark, [(path, SHORT_HEADER)])


def test_many_layouts_are_read_by_one_scan(spark, workdir):
    files, names = [], HEADER.split(",")
    for i in range(len(names)):
        header = ",".join(names[i:] + names[:i])
        files.append((f"{workdir}/turned {i}%.csv", header))
        _write(files[-1][0], header + "\n" + _csv_line(header, valid_sale(id_mutation=str(i))) + "\n", False)
    scanned = scan_csv(spark, files)
    assert scanned._jdf.queryExecution().optimizedPlan().toString().count("csv") == 1
    found = sorted(scanned.collect(), key=lambda r: int(r["id_mutation"]))
    assert [r.asDict() for r in found] == [valid_sale(id_mutation=str(i)) for i in range(len(names))]


def test_scan_rejects_file_whose_header_differs_from_manifest(spark, workdir):
    path = f"{workdir}/liar.csv"
    _write(path, EXTRA_HEADER + "\n" + _csv_line(EXTRA_HEADER, valid_sale()) + "\n", False)
    with pytest.raises(Exception, match="CSV header"):
        scan_csv(spark, [(path, HEADER)]).collect()


def test_quoted_line_breaks(spark, workdir):
    sale = valid_sale(nom_commune="Le\nBourg", type_local=None)
    path = f"{workdir}/breaks.csv"
    _write(path, HEADER + "\n" + _csv_line(HEADER, sale).replace("Le\nBourg", '"Le\nBourg"') + "\n", False)
    assert [r.asDict() for r in scan_csv_paths(spark, [path], line_breaks=True).collect()] == [sale]
    with pytest.raises(Exception, match="MALFORMED"):  # never two broken rows
        scan_csv_paths(spark, [path]).collect()


@pytest.mark.parametrize("change", [lambda line: line.rsplit(",", 1)[0], lambda line: line + ",1"])
def test_short_and_long_records_fail_the_scan(spark, workdir, change):
    path = f"{workdir}/cut.csv"
    _write(path, HEADER + "\n" + change(_csv_line(HEADER, valid_sale())) + "\n", False)
    with pytest.raises(Exception, match="MALFORMED"):
        scan_csv(spark, [(path, HEADER)]).select("id_mutation").collect()


def test_headers_are_read_from_plain_and_compressed_files(spark, workdir):
    paths = []
    for i, header in enumerate([HEADER, EXTRA_HEADER, HEADER]):
        paths.append(f"{workdir}/a b{i}.csv" + (".gz" if i else ""))
        _write(paths[-1], header + "\n" + _csv_line(header, valid_sale(id_mutation=str(i))) + "\n", i > 0)
    assert sorted(r["id_mutation"] for r in scan_csv_paths(spark, paths).collect()) == ["0", "1", "2"]


def test_damaged_records_are_set_aside(spark, workdir):
    # Deliberately corrupted lines, made up for the test: cut off within and outside quotes, and one cell too many.
    damaged = ["cut,2023-01-02", '"a\n""b""",2023-01-02', _csv_line(HEADER, valid_sale()) + ",more"]
    whole = valid_sale(nom_commune=" Le\nBourg ", id_mutation="w")
    line = _csv_line(HEADER, whole).replace(" Le\nBourg ", '" Le\nBourg "')
    path = f"{workdir}/damaged.csv.gz"
    _write(path, "\n".join([HEADER, damaged[0], line, damaged[1], line, damaged[2], "," * HEADER.count(",")]) + "\n", True)
    got = scan_records(spark, [(path, HEADER)]).collect()
    assert [r["damaged_record"] for r in got] == [damaged[0], None, damaged[1], None, damaged[2], None]
    empty = dict.fromkeys(REQUIRED_COLUMNS)
    assert [{c: r[c] for c in REQUIRED_COLUMNS} for r in got] == [empty, whole, empty, whole, empty, empty]


def test_landing_zone_scan_tags_lines(spark, workdir):
    rows = MANIFEST_ROWS[:6]
    for fid, rel, size, _, header in rows:
        if size == 0:
            _write(f"{workdir}/{rel}", "", False)
        else:
            body = [_csv_line(header, valid_sale(id_mutation=f"id{fid}"))] if header != SHORT_HEADER else []
            _write(f"{workdir}/{rel}", "\n".join([header, *body]) + "\n", True)
    got = scan_landing_zone(spark, manifest(spark, rows), workdir).collect()
    assert sorted((r["id_mutation"], r["extract_year"], r["extract_departement"], r["file_path"]) for r in got) == [
        ("id1", 2023, "75", rows[0][1]),
        ("id2", 2023, "75", rows[1][1]),
        ("id5", 2023, "13", rows[4][1]),
    ]


def test_clean_and_model_straight_from_files(spark, workdir):
    from starmart.plans.warehouse import build_warehouse_from_files, clean_extract_files

    path = f"{workdir}/extract.csv.gz"
    rows = [valid_sale(id_mutation="a"), valid_sale(id_mutation="b", valeur_fonciere="0"), valid_sale(id_mutation="a", surface_reelle_bati="80")]
    _write(path, "\n".join([EXTRA_HEADER] + [_csv_line(EXTRA_HEADER, r) for r in rows]) + "\n", True)
    cleaned = clean_extract_files(spark, [path]).collect()
    assert [(r["id_mutation"], r["surface_reelle_bati"], r["prix_m2"]) for r in cleaned] == [("a", 80.0, 2500)]
    wh = build_warehouse_from_files(spark, [path])
    assert wh.fact_transactions.count() == 1 and wh.dim_location.count() == 1


def _extract_lines(spark, *file_ids):
    rows = [(*(valid_sale().get(c) for c in REQUIRED_COLUMNS), f) for f in file_ids]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", file_id bigint")


def test_first_file_without_lines_counts_as_loaded(spark, workdir):
    lines = _extract_lines(spark, 2)  # file 1 has a header only
    for batch, loaded in ((MANIFEST_ROWS[:1], 1), (MANIFEST_ROWS[1:2], 0)):
        assert I.ingest(spark, manifest(spark, batch), lines, f"{workdir}/raw") == loaded
    assert I.read_raw_table(spark, f"{workdir}/raw").count() == 0


def test_write_stopped_before_its_ledger_entry_is_repeated(spark, workdir):
    files, raw = manifest(spark, MANIFEST_ROWS[:1]), f"{workdir}/raw"
    half = I.tag_lines(chosen_files(accepted_files(files)), _extract_lines(spark, 1))
    half.write.partitionBy("extract_year", "extract_departement").parquet(raw)
    assert I.ingest(spark, files, _extract_lines(spark, 1, 1, 1), raw) == 1
    assert I.read_raw_table(spark, raw).count() == 3
    assert I.ingest(spark, files, _extract_lines(spark, 1, 1, 1), raw) == 0


def test_split_by_landing_reads_only_its_own_partitions(spark, workdir):
    files, raw = manifest(spark, MANIFEST_ROWS), f"{workdir}/raw"
    I.ingest(spark, files, lines_for(spark, range(1, 9)), raw)
    old, new = I.split_by_landing(spark, files, raw, _t(3))
    assert {r["file_path"] for r in old.collect()} == {MANIFEST_ROWS[0][1]}
    assert {r["file_path"] for r in new.collect()} == {MANIFEST_ROWS[4][1]}
    for half in (old, new):
        assert "dynamicpruning" in half._jdf.queryExecution().executedPlan().toString()


def test_later_delivery_compared_with_the_loaded_one(spark):
    sale = lambda number, file_id, **cells: valid_sale(id_mutation=number, file_id=file_id, **cells)
    rows = [
        sale("same", 1), sale("same", 2), sale("same", 2),  # repeats don't matter
        sale("fewer", 1), sale("fewer", 1, code_postal=None), sale("fewer", 2),
        sale("other", 1), sale("other", 2, valeur_fonciere="1"),
        sale("gone", 1), sale("fresh", 2), sale("elsewhere", 5),
    ]
    columns = [*REQUIRED_COLUMNS, "file_id"]
    lines = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", file_id bigint")
    found = I.edition_revisions(manifest(spark, MANIFEST_ROWS), lines)
    # File 8 holds no line at all, so all that file 5 has would go.
    assert _table(found) == [(2, 2023, "75", 1, 1, 1, 2, 1), (8, 2023, "13", 5, 0, 1, 0, 0)]


def test_deliveries_are_compared_without_moving_their_cells(spark):
    found = I.edition_revisions(manifest(spark, MANIFEST_ROWS), lines_for(spark, range(1, 9)))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    steps = found._jdf.queryExecution().explainString(mode).split("\n\n")
    moved = [s for s in steps if ") Exchange" in s and "Input" in s]
    assert moved and not [s for s in moved if "nom_commune" in s]


def test_headers_of_compressed_files_leave_no_decompressor_in_use(spark, workdir):
    paths = [f"{workdir}/{k}.csv.deflate" for k in range(5)]
    for path in paths:
        with open(path, "wb") as f:
            f.write(zlib.compress(b"a,b\n1,2\n"))
    compress = spark._jvm.org.apache.hadoop.io.compress
    codec = compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(spark._jvm.org.apache.hadoop.fs.Path(paths[0]))
    before = compress.CodecPool.getLeasedDecompressorsCount(codec)
    assert read_headers(spark, paths) == ["a,b"] * 5
    assert compress.CodecPool.getLeasedDecompressorsCount(codec) == before
