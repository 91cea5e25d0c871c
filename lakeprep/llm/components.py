"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("low", "node").alias("low"))
    return both.join(smallest, "node").filter("other > node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low"))).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (two integer columns) that can reach a smaller node.

    ``component`` is the smallest node reachable. Nodes that are the smallest of
    their component have no row. Self-links, repeated links and links with a
    NULL end are harmless. Every round works on the link table alone, joined on
    its nodes, and is written to the shared folder.
    """
    a, b = links.columns
    ordered = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    current = stored(ordered.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low"))).distinct(), "links")
    seen = _signature(current)
    while seen[0]:
        current = stored(_small_star(_large_star(current)), "links")
        now = _signature(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
