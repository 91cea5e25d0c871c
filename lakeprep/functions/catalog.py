"""Catalog functions: register, call by qualified name, drop.

Functions are SQL functions stored in the session catalog with their types and
a comment. Their bodies are Spark expressions, so calls run in the JVM on every
row of a table without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import SparkSession

from lakeprep.functions.text import WORD_PATTERN
from lakeprep.sinks.warehouse import quote_ident, quote_literal, split_name

COUNT_WORDS_COMMENT = "Number of white-space-separated words of a text; NULL for NULL text."


def _qualified_sql(name: str) -> str:
    return ".".join(quote_ident(p) for p in split_name(name))


def register_function(
    spark: SparkSession,
    name: str,
    params: str,
    returns: str,
    body: str,
    comment: str | None = None,
) -> None:
    """Create or replace ``name(params) RETURNS returns`` with a SQL expression body."""
    parts = split_name(name)
    if len(parts) >= 2:
        ns = ".".join(quote_ident(p) for p in parts[:-1])
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {ns}")
    stmt = f"CREATE OR REPLACE FUNCTION {_qualified_sql(name)}({params}) RETURNS {returns}"
    if comment:
        stmt += f" COMMENT {quote_literal(comment)}"
    stmt += f" RETURN {body}"
    spark.sql(stmt)


def register_count_words(spark: SparkSession, name: str = "training.count_words") -> None:
    """``count_words(text STRING) RETURNS INT``: white-space-separated words."""
    body = f"CAST(regexp_count(text, {quote_literal(WORD_PATTERN)}) AS INT)"
    register_function(spark, name, "text STRING", "INT", body, COUNT_WORDS_COMMENT)


def call_function(name: str, **kwargs: Column | str) -> Column:
    """A call of a catalog function by qualified name with named arguments."""
    args = []
    for param, value in kwargs.items():
        expr = value if isinstance(value, str) else None
        if expr is None:
            raise TypeError("pass column names as strings")
        args.append(f"{quote_ident(param)} => {quote_ident(expr)}")
    return F.expr(f"{_qualified_sql(name)}({', '.join(args)})")


def drop_function(spark: SparkSession, name: str) -> None:
    """Drop a function; a missing one is no error."""
    spark.sql(f"DROP FUNCTION IF EXISTS {_qualified_sql(name)}")


def function_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.functionExists(".".join(split_name(name)))
