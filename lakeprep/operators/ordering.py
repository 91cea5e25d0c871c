"""Global sorts that stay balanced when one sort key is very frequent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_splittable(df: DataFrame, *order: Column) -> DataFrame:
    """``df.orderBy(*order)`` with a hidden per-row tie-breaker as the last key.

    Range partitioning splits the sort into tasks by key ranges; a single key
    value holding a large share of the rows could not be split and would land
    in one task. The tie-breaker (stable for a given input) makes every row's
    key distinct, so the partitioner can cut through such a value. Rows equal
    in ``order`` keep no particular order among themselves.
    """
    tagged = df.withColumn("_row", F.monotonically_increasing_id())
    return tagged.orderBy(*order, F.col("_row")).drop("_row")
