import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from starmart.schemas import REQUIRED_COLUMNS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def source_rows(spark, rows):
    """A source frame from dicts of text cells; unspecified columns are NULL, file_id defaults to 1."""
    cols = list(REQUIRED_COLUMNS) + ["file_id"]
    data = [tuple(r.get(c, 1 if c == "file_id" else None) for c in cols) for r in rows]
    schema = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", file_id bigint"
    return spark.createDataFrame(data, schema)


def valid_sale(**changes):
    """A valid house sale (made up for the tests); keyword arguments replace cells."""
    row = {
        "id_mutation": "2023-000000001",
        "date_mutation": "2023-03-15",
        "numero_disposition": "1",
        "nature_mutation": "Vente",
        "valeur_fonciere": "200000",
        "code_postal": "75011",
        "code_commune": "75111",
        "nom_commune": "Paris 11e",
        "code_departement": "75",
        "type_local": "Maison",
        "surface_reelle_bati": "100",
        "nombre_pieces_principales": "4",
    }
    row.update(changes)
    return row
