"""Loads that readers see only after they have passed their checks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.sinks.warehouse import Warehouse


class Checked(NamedTuple):
    row_count: int
    missing_keys: int
    duplicate_keys: int
    published: bool


def publish_checked(wh: Warehouse, rows: DataFrame, name: str, keys: Sequence[str]) -> Checked:
    """Replace table ``name`` by ``rows`` if no key is missing or held twice; else leave it as it is.

    The rows are first written to a table of their own, so that what is checked
    is what gets published. That table stays, for a look at a refused load.
    NULL keys equal each other.
    """
    staged = wh.table(wh.overwrite(rows, f"{name}_staged"))
    missing = F.greatest(*(F.col(key).isNull() for key in keys)) if len(keys) > 1 else F.col(keys[0]).isNull()
    per_key = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    counts = per_key.agg(total("_rows"), total(F.when(missing, F.col("_rows"))), F.count_if(F.col("_rows") > 1)).first()
    passed = counts[1] == counts[2] == 0
    if passed:
        wh.overwrite(staged, name)
    return Checked(*counts, passed)
