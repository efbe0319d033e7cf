"""Physical-plan checks: native expressions only, pruned scans, pruned partitions."""

import re

import pytest

from starmart import jobs
from starmart.schemas import REQUIRED_COLUMNS

QUESTIONS = [
    "clean_transactions",
    "avg_unit_price_by_region",
    "top_communes_by_median",
    "yearly_trend_by_departement",
    "weekend_effect",
    "commune_spelling_conflicts",
    "malformed_cells_report",
]
DERIVED_COLUMNS = {"year", "month", "prix_m2"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUESTIONS)
def test_plans_stay_native_and_read_only_contract_columns(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().toString() + _plan(df)
    assert "EvalPython" not in text and "PythonUDF" not in text
    scans = re.findall(r"FileScan parquet \[([^\]]*)\].*?Location: [^\[]*\[([^\]]*)", _plan(df))
    assert scans
    for scan, location in scans:
        cols = {re.sub(r"#\d+L?$", "", c) for c in scan.split(",")}
        derived = set() if str(data_root) in location else DERIVED_COLUMNS  # cleaned rows stored by the job hold these too
        assert cols <= set(REQUIRED_COLUMNS) | {"file_id"} | derived, (cols, location)


def test_partition_slice_reads_one_partition(spark, data_root, capsys):
    df = jobs.partition_slice(spark, f"{data_root}/sf0.001")
    capsys.readouterr()
    df.explain(mode="formatted")
    text = capsys.readouterr().out
    (filters,) = re.findall(r"PartitionFilters: \[(.*)\]", text)
    assert "year" in filters and "= 2023" in filters and "code_departement" in filters and "= 75" in filters
