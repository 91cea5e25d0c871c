"""Keep one row per key: the latest version by an ordering column.

``latest_per_key`` is a grouped ``max`` over a struct whose first field is the
ordering column, followed by every other column as tie-breakers. It is an
aggregate, so Spark reduces copies inside each task before the shuffle (a key
holding a third of all rows sends one partial row per task), and the choice
among ties is deterministic: the greatest row in column order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], latest_by: str) -> DataFrame:
    """One row per ``keys`` (NULL equals NULL): the row with the greatest ``latest_by``."""
    rest = [c for c in df.columns if c not in keys and c != latest_by]
    best = F.max(F.struct(latest_by, *rest)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *(F.col(f"_best.{c}").alias(c) for c in [latest_by, *rest])).select(*df.columns)
