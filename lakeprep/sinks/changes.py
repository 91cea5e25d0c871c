"""Changes to stored tables that rewrite only the partitions they touch.

Spark's file tables know overwrites and appends. Merging late rows by key,
erasing rows on request and compacting small files are built here on
``Warehouse.replace_partitions``: the affected partitions are written anew and
swapped in, so a failure leaves the table as it was and all other files stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.sinks.warehouse import Warehouse, checksum

BUCKET = "bucket"


def bucket_of(*columns: str, buckets: int) -> Column:
    """The bucket of a key, for tables that are partitioned by it."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def within(columns: list[str], touched: list[tuple]) -> Column:
    """Rows of the given partitions, as a filter that prunes all others."""
    if len(columns) == 1:
        named = F.col(columns[0]).isin([v for v, in touched if v is not None])
        return named | F.col(columns[0]).isNull() if (None,) in touched else named
    each = (reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, values, strict=True))) for values in touched)
    return reduce(Column.__or__, each, F.lit(False))


def merge_latest(wh: Warehouse, rows: DataFrame, name, keys: tuple[str, ...], newest: tuple[str, ...], buckets: int = 16) -> None:
    """Add or update one row per key; the greatest of ``newest`` wins, whether stored or delivered.

    The table is partitioned by a hash of the key, and a delivery rewrites only
    the buckets of its own keys. Delivering rows again changes nothing.
    """
    rest = [c for c in rows.columns if c not in keys and c not in newest]
    best = F.max(F.struct(*newest, *rest)).alias("best")

    def latest(df: DataFrame) -> DataFrame:
        return df.groupBy(BUCKET, *keys).agg(best).select(*keys, *(F.col(f"best.{c}").alias(c) for c in [*newest, *rest]), BUCKET)

    delivered = latest(rows.withColumn(BUCKET, bucket_of(*keys, buckets=buckets)))
    if not wh.exists(name):
        wh.append(delivered, name, partition_by=(BUCKET,))
        return
    touched = [tuple(r) for r in delivered.select(BUCKET).distinct().collect()]
    if touched:
        stored = wh.table(name).filter(within([BUCKET], touched))
        wh.replace_partitions(latest(stored.unionByName(delivered)), name, touched, operation="merge")


def erase_rows(wh: Warehouse, name, matches: Column) -> int:
    """Remove the rows for which ``matches`` is true from a partitioned table; returns how many there were.

    Only partitions that hold such a row are rewritten. A row for which the
    condition is NULL stays.
    """
    table, columns = wh.table(name), wh.partition_columns(wh.name(name))
    found = table.filter(matches).groupBy(*columns).agg(F.count(F.lit(1)).alias("removed")).collect()
    touched = [tuple(r)[:-1] for r in found]
    if touched:
        kept = table.filter(within(columns, touched)).filter(~F.coalesce(matches, F.lit(False)))
        wh.replace_partitions(kept, name, touched, operation="erase")
    return sum(r["removed"] for r in found)


def data_files(wh: Warehouse, name) -> DataFrame:
    """The files that a read of a partitioned table uses: partition columns, ``files`` and ``bytes``."""
    columns = wh.partition_columns(wh.name(name))
    used = wh.table(name).select(*columns, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    return used.groupBy(*columns).agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def compact_files(wh: Warehouse, name, most_bytes: int = 128 << 20) -> int:
    """Merge the small files of each partition into as few as hold ``most_bytes`` each; returns the partitions rewritten.

    The new files are checked against the old rows before they are swapped in.
    Partitions whose value is NULL keep their files.
    """
    columns = wh.partition_columns(wh.name(name))
    needed = F.ceil(F.col("bytes") / most_bytes)
    crowded = data_files(wh, name).filter(F.col("files") > needed).dropna(subset=columns).select(*columns, needed.alias("_files")).collect()
    touched = [tuple(r)[:-1] for r in crowded]
    if not touched:
        return 0
    old = wh.table(name).filter(within(columns, touched))
    sizes = wh.spark.createDataFrame(crowded, "struct<" + ", ".join(f"`{c}`: {old.schema[c].dataType.simpleString()}" for c in columns) + ", _files: bigint>")
    dealt = old.join(F.broadcast(sizes), columns).withColumn("_file", F.pmod(F.xxhash64(*old.columns), "_files"))
    wh.replace_partitions(dealt.repartition(*columns, "_file"), name, touched, operation="compact", expected=tuple(old.agg(*checksum(old.columns)).first()))
    return len(touched)
