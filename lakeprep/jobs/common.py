"""Shared plumbing of the jobs: input tables and a fresh warehouse per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.session import new_workspace
from lakeprep.sinks.warehouse import Warehouse
from lakeprep.sources.tables import read_input

SCHEMA = "training"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, name)


def warehouse(spark: SparkSession, label: str, schema: str = SCHEMA, fmt: str = "parquet") -> Warehouse:
    """A warehouse over a new folder of the shared root, so reruns never see old files."""
    return Warehouse(spark, new_workspace(spark, label), schema=schema, fmt=fmt, new=True)


def sql_whitespace_chars() -> str:
    """DuckDB expression for the string of all white-space characters (see PY_WHITESPACE)."""
    from lakeprep.functions.text import PY_WHITESPACE

    return "(" + " || ".join(f"chr({ord(c)})" for c in PY_WHITESPACE) + ")"


# RE2 (DuckDB) character class of the same white space, for word counts.
SQL_WORD_CLASS = (
    r"[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)


def sql_lower(expr: str) -> str:
    """DuckDB lower-casing with the full Unicode default mapping of U+0130 (to 'i' + U+0307)."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"
