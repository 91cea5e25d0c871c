"""Tables whose earlier versions stay readable and can be brought back.

Every write gets a folder of its own, registered as one partition of the table.
An overwrite or a restore only changes which of these partitions the catalog
shows; no earlier file is touched. The write history tells which writes make up
each version. It is written last, so a write that failed half-way is undone by
the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.sinks.warehouse import TableName, Warehouse

VERSION = "table_version"


def _versions(wh: Warehouse, n: TableName) -> list[dict[int, int]]:
    """For each version, the writes that it shows and their row counts."""
    found: list[dict[int, int]] = []
    for row in wh.history(n).orderBy("version").collect():
        operation, _, restored = row["operation"].partition(" to version ")
        if operation == "restore":
            found.append(found[int(restored)])
        else:
            earlier = found[-1] if found and operation == "append" else {}
            found.append({**earlier, row["version"]: row["num_rows"]})
    return found


def _version(wh: Warehouse, n: TableName, version: int) -> dict[int, int]:
    known = _versions(wh, n)
    if not 0 <= version < len(known):
        raise ValueError(f"{n} has no version {version}, only 0 to {len(known) - 1}")
    return known[version]


def _folder(wh: Warehouse, n: TableName, write: int) -> str:
    return f"{wh.location(n)}/{VERSION}={write}"


def _show(wh: Warehouse, n: TableName, writes: dict[int, int]) -> None:
    """Let the table consist of the given writes."""
    there = {int(row.partition.split("=")[1]) for row in wh.spark.sql(f"SHOW PARTITIONS {n.sql}").collect()}
    wh.add_partitions(n, {(w,): _folder(wh, n, w) for w in writes if w not in there})
    if hidden := there - writes.keys():
        wh.spark.sql(f"ALTER TABLE {n.sql} DROP {', '.join(f'PARTITION ({VERSION} = {w})' for w in sorted(hidden))}")
    wh.spark.sql(f"REFRESH TABLE {n.sql}")


def write_version(wh: Warehouse, df: DataFrame, name, mode: str = "append") -> int:
    """Append to or overwrite a table, keeping its earlier versions; returns the new version's number.

    The table has the partition column ``table_version``, the write that brought
    each row. It gains new columns; a changed column type is refused, also by an
    overwrite, since earlier versions must stay readable. ``df`` may read the table.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown write mode {mode!r}")
    n = wh.name(name)
    df = df.drop(VERSION)
    if not wh.exists(n):
        wh.create_table(n, T.StructType([*df.schema.fields, T.StructField(VERSION, T.LongType())]), partition_by=(VERSION,))
    elif wh.partition_columns(n) != [VERSION]:
        raise ValueError(f"{n} does not keep its versions")
    wh.add_columns(df.schema, n)
    known = _versions(wh, n)
    version = len(known)
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("num_rows")).write.format(wh.table_format(n)).mode("overwrite").save(_folder(wh, n, version))
    rows = int(obs.get["num_rows"])
    earlier = known[-1] if known and mode == "append" else {}
    _show(wh, n, {**earlier, version: rows})
    wh.record_write(n, mode, None, rows, table_name=n.table)
    return version


def read_version(wh: Warehouse, name, version: int) -> DataFrame:
    """The rows of an earlier version, with the columns that the table has now."""
    n = wh.name(name)
    folders = [_folder(wh, n, w) for w in _version(wh, n, version)]
    schema = T.StructType([f for f in wh.table(n).schema.fields if f.name != VERSION])
    return wh.spark.read.format(wh.table_format(n)).schema(schema).load(folders)


def restore_version(wh: Warehouse, name, version: int) -> None:
    """Bring the table back to an earlier version, as a new one; an unknown version is an error and changes nothing."""
    n = wh.name(name)
    writes = _version(wh, n, version)
    _show(wh, n, writes)
    wh.record_write(n, f"restore to version {version}", None, sum(writes.values()), table_name=n.table)
