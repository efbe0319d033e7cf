"""The twelve-column source contract: projection, typing and date parsing of extract lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import lenient_date, lenient_double, lenient_int, well_formed
from starmart.schemas import DOUBLE_COLUMNS, INTEGER_COLUMNS, REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when a source lacks required columns; ``missing`` names them in contract order."""

    def __init__(self, missing: list[str], where: str = "source"):
        self.missing = missing
        super().__init__(f"{where} lacks required columns: {', '.join(missing)}")


def missing_columns(columns: Iterable[str]) -> list[str]:
    """Required columns absent from ``columns`` (exact, case-sensitive), in contract order."""
    present = set(columns)
    return [c for c in REQUIRED_COLUMNS if c not in present]


def select_source(df: DataFrame, where: str = "source") -> DataFrame:
    """Project ``df`` onto the twelve required columns as text, failing if any is absent."""
    missing = missing_columns(df.columns)
    if missing:
        raise MissingColumnsError(missing, where)
    return df.select(*[F.col(c).cast("string").alias(c) for c in REQUIRED_COLUMNS])


def type_source(df: DataFrame, strict: bool = False) -> DataFrame:
    """Type the twelve source columns; ``date_mutation`` stays text.

    Lenient mode turns a malformed integer or number into NULL and keeps the row. Strict mode fails
    the job on the first non-empty cell that does not type.
    """
    src = select_source(df)
    rules = {c: lenient_int for c in INTEGER_COLUMNS} | {c: lenient_double for c in DOUBLE_COLUMNS}
    if strict:
        # As a row filter the check also runs when a query reads none of the typed columns.
        kinds = {lenient_int: "integer", lenient_double: "number", lenient_date: "date"}
        for c, rule in (rules | {"date_mutation": lenient_date}).items():
            src = src.where(well_formed(F.col(c), rule, f"{kinds[rule]} in {c}"))
    return src.select(*[rules[c](F.col(c)).alias(c) if c in rules else F.col(c) for c in REQUIRED_COLUMNS])


def parse_source(df: DataFrame, strict: bool = False) -> DataFrame:
    """Typed source rows with ``date_mutation`` parsed to a date (NULL when unparseable; strict: the job fails)."""
    return type_source(df, strict=strict).withColumn("date_mutation", lenient_date(F.col("date_mutation")))
