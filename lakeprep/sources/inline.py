"""Small tables built from Python rows: seed data and literal inserts.

Rows may be a list (checked eagerly on the driver) or an RDD of tuples or
dictionaries produced by another Spark job (checked in the tasks, before any row is returned).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.session import new_workspace
from lakeprep.sinks.warehouse import quote_ident


def typed_rows(spark: SparkSession, rows, ddl: str) -> DataFrame:
    """A table from tuples and a declared schema such as ``'id BIGINT, name STRING'``.

    Every value is checked against its declared type and every tuple against
    the column count; a mismatch raises an error instead of producing rows.
    """
    if not _is_rdd(rows):
        return spark.createDataFrame([tuple(r) for r in rows], ddl, verifySchema=True)
    path = new_workspace(spark, "typed_rows")
    spark.createDataFrame(rows, ddl, verifySchema=True).write.parquet(path)  # all rows are checked before one is returned
    return spark.read.schema(ddl).parquet(path)


def inferred_rows(spark: SparkSession, rows) -> DataFrame:
    """A table from dictionaries; columns are the keys sorted by name, types inferred.

    Types are inferred from every row (a key missing or None in some rows is
    NULL there), so the result does not depend on which rows come first.
    """
    df = spark.createDataFrame(rows, samplingRatio=1.0) if _is_rdd(rows) else spark.createDataFrame(list(rows))
    return df.select(*(F.col(quote_ident(name)) for name in sorted(df.columns)))


def _is_rdd(rows: Iterable) -> bool:
    return hasattr(rows, "mapPartitions") and hasattr(rows, "getNumPartitions")
