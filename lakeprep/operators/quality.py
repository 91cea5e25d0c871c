"""Validation results as DataFrames: row counts per stage, NULL profiles, duplicate keys.

Each check is one scan with partial (map-side) aggregation, so a hot key is
pre-counted inside every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_counts(spark: SparkSession, stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One ``(stage, row_count)`` row per labelled DataFrame, in the order given.

    The counts are global aggregates over each stage, combined with
    ``unionByName``; nothing is collected to the driver.
    """
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("stage"), "row_count")
        for label, df in stages
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_counts_one_pass(df: DataFrame, stages: Sequence[tuple[str, Column | None]]) -> DataFrame:
    """``(stage, row_count)`` for stages that are filters of one input, from a single scan.

    Each stage is a label and the condition its rows meet (None: every row);
    one aggregate counts them all and ``stack`` turns the counts into rows.
    """
    aggs = [
        (F.count(F.lit(1)) if cond is None else F.count_if(F.coalesce(cond, F.lit(False)))).alias(f"n{i}")
        for i, (_, cond) in enumerate(stages)
    ]
    pairs = ", ".join(f"'{label}', n{i}" for i, (label, _) in enumerate(stages))
    return df.agg(*aggs).selectExpr(f"stack({len(stages)}, {pairs}) AS (stage, row_count)")


def null_profile(df: DataFrame, columns: Sequence[str] | None = None, with_row_count: bool = False) -> DataFrame:
    """Exactly one row: ``missing_<c>`` = rows where ``c`` is NULL, all in one scan."""
    cols = list(columns) if columns is not None else df.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in cols]
    if with_row_count:
        aggs = [F.count(F.lit(1)).alias("row_count")] + aggs
    return df.agg(*aggs)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Keys held by more than one row (NULL equals NULL), with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def keep_candidates(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns appear in ``keys`` (a null-safe left semi join).

    Spark picks the join by the size of ``keys`` in bytes, once more when it has
    been computed.
    """
    renamed = keys.select(*(F.col(c).alias(f"_key_{c}") for c in on))
    # NULL keys form a group of their own, so they must match each other here.
    cond = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in on]
    return df.join(renamed, cond, "left_semi")


def duplicate_values(df: DataFrame, key: str, distinct_of: str) -> DataFrame:
    """Values of ``key`` held by several rows, with the number of distinct non-NULL ``distinct_of``.

    A first pass groups only a 64-bit hash of ``key``; rows whose hash occurs
    once cannot be duplicates. The remaining
    candidates are grouped exactly by ``key`` (a hash collision can only add a
    candidate, never lose one), first per ``(key, distinct_of)``, then per
    ``key``, so no group is gathered in one task.
    """
    hashed = df.withColumn("_h", F.xxhash64(key))
    repeated = (
        hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("_h")
    )
    candidates = keep_candidates(hashed, repeated, ["_h"]).drop("_h")
    pairs = candidates.groupBy(key, distinct_of).agg(F.count(F.lit(1)).alias("n"))
    per_key = pairs.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(distinct_of).alias(f"{distinct_of}_count"),
    )
    return per_key.filter(F.col("row_count") > 1)


def duplicate_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Per key held by several rows: ``row_count`` and ``distinct_rows`` (whole rows, NULL equals NULL).

    Only the key column is shuffled to find repeated keys, and whole rows are
    grouped for those keys alone.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(key)
    candidates = keep_candidates(df, repeated, [key])
    whole = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = whole.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.filter(F.col("row_count") > 1)
