"""Exact medians per group, without bringing a group together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(rows: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """``group, median`` of a whole-number column; the mean of the two middle values for an even count.

    Values are first counted in ranges of ``width``. The counts tell in which
    range the middle values lie, and only the rows of that range are ranked.
    NULL is a group like any other; NULL values do not count.
    """
    ranged = rows.filter(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).alias("v"), F.floor(F.col(value) / width).alias("range"))
    counts = ranged.groupBy("g", "range").agg(F.count(F.lit(1)).alias("n"))
    up_to, whole = Window.partitionBy("g").orderBy("range"), Window.partitionBy("g")
    counts = counts.withColumns({"before": F.sum("n").over(up_to) - F.col("n"), "total": F.sum("n").over(whole)})
    lower, upper = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    holds = lambda place: (F.col("before") <= place) & (place < F.col("before") + F.col("n"))
    middle = counts.filter(holds(lower) | holds(upper)).select(F.col("g").alias("of"), F.col("range").alias("at"), "before", "total")
    near = ranged.join(middle, F.col("g").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    place = F.col("before") + F.row_number().over(Window.partitionBy("g", "range").orderBy("v")) - 1
    return near.withColumn("place", place).filter(F.col("place").isin(lower, upper)).groupBy(F.col("g").alias(group)).agg(F.avg("v").alias("median"))
