"""From observations of a value at points in time to the times at which it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def changes(seen: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Rows of ``seen`` whose ``value`` differs from the one before it in time, and the first of each ``key``.

    A key has at most one row per time. Each month is thinned out by itself
    before the months of a key meet, so one busy key is spread over tasks.
    """
    for within in ([F.col(key), F.trunc(time, "month")], [F.col(key)]):
        before = F.lag(F.struct(value)).over(Window.partitionBy(*within).orderBy(time))
        seen = seen.withColumn("_before", before).filter(~F.struct(value).eqNullSafe(F.col("_before"))).drop("_before")
    return seen
