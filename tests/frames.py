"""Helpers to compare a Spark result with the same query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("mutation_lines", "extract_files", "dept_regions")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date() if ts == ts.normalize() else ts.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-6) -> list[str]:
    """Differences between a Spark DataFrame and an expected pandas frame (same column names)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        common = [c for c in got.columns if c in expected.columns]
    else:
        common = list(got.columns)
    a, b = rows(got, common), rows(expected, common)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(u, v, rel, abs_tol) for u, v in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: {bad[0][0]} vs {bad[0][1]}")
    return problems
