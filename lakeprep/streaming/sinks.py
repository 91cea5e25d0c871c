"""Streaming writes into catalog tables, exactly once per input row.

Each streaming flow has its own checkpoint at
``<checkpoint root>/<catalog>/<schema>/<table>/<flow>``. Micro-batches are
written by ``foreachBatch`` into ``<table>/flow_id=<flow>/batch_id=<id>/``
with overwrite, so a batch replayed after a failure replaces its own earlier
files instead of adding them twice, and several flows can feed one table
without sharing a file-sink log. ``flow_id`` and ``batch_id`` are partition
columns of the registered table; they record which flow and micro-batch
delivered each row.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeprep.session import path_exists
from lakeprep.sinks.warehouse import SchemaChangeError, TableName, Warehouse

FLOW_PATTERN = re.compile(r"^[A-Za-z0-9_\-]+$")
LINEAGE_COLUMNS = ("flow_id", "batch_id")
_CATALOG = Lock()  # several flows may create or widen one table at once


def checkpoint_location(wh: Warehouse, name, flow: str, checkpoint_root: str | None = None) -> str:
    n = wh.name(name)
    root = (checkpoint_root or f"{wh.root}/_checkpoints").rstrip("/")
    return f"{root}/{n.catalog}/{n.schema}/{n.table}/{flow}"


def batch_location(wh: Warehouse, name, flow: str, batch_id: int) -> str:
    return f"{wh.location(name)}/flow_id={flow}/batch_id={batch_id}"


def _check_flow(flow: str) -> None:
    if not FLOW_PATTERN.match(flow):
        raise ValueError(f"flow name must be letters, digits, '_' or '-': {flow!r}")


def write_batch(
    wh: Warehouse,
    df: DataFrame,
    name,
    flow: str,
    batch_id: int,
    partition_by: tuple[str, ...] = (),
    fmt: str | None = None,
) -> int:
    """Write one micro-batch to its own folder, replacing an earlier attempt of the same batch.

    The batch's partitions are registered before it counts as done, so no row is
    lost to readers if the job stops afterwards, and earlier batches are not
    listed again. With partition columns, the rows are rebalanced on them first,
    so each partition value gets about one file, while adaptive execution still
    splits a large value across tasks.
    """
    n = register_streamed_table(wh, name, df.schema, partition_by, fmt)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("num_rows")).write.format(wh.table_format(n)).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    location = batch_location(wh, n, flow, batch_id)
    writer.save(location)
    rows = int(obs.get["num_rows"])
    folders = wh.partition_folders(location, list(partition_by)) if rows else {}
    wh.add_partitions(n, {(flow, batch_id, *values): path for values, path in folders.items()})
    return rows


def register_streamed_table(
    wh: Warehouse,
    name,
    schema: T.StructType,
    partition_by: tuple[str, ...] = (),
    fmt: str | None = None,
) -> TableName:
    """Create a flow/batch-partitioned table if it is missing; an existing one gains the columns that it lacks.

    Batches that lie in the table's folder, though the catalog does not know
    the table, are registered with it.
    """
    n = wh.name(name)
    with _CATALOG:
        if wh.exists(n):
            wh.add_columns(schema, n)
        else:
            earlier = path_exists(wh.spark, wh.location(n))
            wh.create_table(n, _layout(schema, partition_by), fmt, (*LINEAGE_COLUMNS, *partition_by))
            if earlier:
                wh.spark.sql(f"ALTER TABLE {n.sql} RECOVER PARTITIONS")
        wh.spark.sql(f"REFRESH TABLE {n.sql}")
    return n


def _layout(schema: T.StructType, partition_by: tuple[str, ...]) -> T.StructType:
    data = [f for f in schema.fields if f.name not in partition_by and f.name not in LINEAGE_COLUMNS]
    lineage = [T.StructField("flow_id", T.StringType()), T.StructField("batch_id", T.LongType())]
    return T.StructType([*data, *lineage, *(schema[c] for c in partition_by)])


def check_streamable(wh: Warehouse, name, partition_by: tuple[str, ...] = ()) -> None:
    """Refuse a table with other partition columns before a stream has taken any input for it."""
    n = wh.name(name)
    if wh.exists(n) and wh.partition_columns(n) not in ([*LINEAGE_COLUMNS, *partition_by], list(partition_by)):
        raise SchemaChangeError(f"{n} is partitioned by {wh.partition_columns(n)}, the stream by {list(partition_by)}")


def adopt_batch_table(wh: Warehouse, name) -> None:
    """Let streams append to a table that batches wrote; a streamed table stays as it is.

    The table is registered anew with the lineage columns. Its files stay where
    they are, as batch 0 of flow ``batch``. Later batch deliveries go through
    ``append_batch``.
    """
    n = wh.name(name)
    parts = wh.partition_columns(n)
    if parts[:2] == list(LINEAGE_COLUMNS):
        return
    if parts:
        folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        found = {tuple(r)[:-1]: unquote(r["folder"]) for r in wh.table(n).select(*parts, folder.alias("folder")).distinct().collect()}
    else:
        found = {(): wh.registered_location(n)}
    schema, fmt = wh.table(n).schema, wh.table_format(n)
    streamed = TableName(n.catalog, n.schema, f"{n.table}__streamed")
    wh.spark.sql(f"DROP TABLE IF EXISTS {streamed.sql}")
    wh.create_table(streamed, _layout(schema, tuple(parts)), fmt, (*LINEAGE_COLUMNS, *parts), location=wh.location(n))
    wh.add_partitions(streamed, {("batch", 0, *values): path for values, path in found.items()})
    wh.rename(streamed, n)


def start_flow(
    wh: Warehouse,
    stream: DataFrame,
    name,
    flow: str,
    partition_by: tuple[str, ...] = (),
    checkpoint_root: str | None = None,
    fmt: str | None = None,
    process: Callable[[DataFrame, int], None] | None = None,
    written: list[int] | None = None,
    checked: bool = True,
) -> StreamingQuery:
    """Start one flow that takes all input available now and then stops.

    Unless ``process`` writes other columns than the stream's (``checked`` is
    False then), a changed column type is refused before anything is read. Rows written by each micro-batch are appended to ``written`` when given.
    """
    _check_flow(flow)
    check_streamable(wh, name, partition_by)
    if wh.exists(name):
        if checked:
            wh.check_columns(stream.schema, wh.name(name))
        adopt_batch_table(wh, name)

    def _write(batch: DataFrame, batch_id: int) -> None:
        n = write_batch(wh, batch, name, flow, batch_id, partition_by, fmt)
        if written is not None:
            written.append(n)

    return (
        stream.writeStream.foreachBatch(process or _write)
        .option("checkpointLocation", checkpoint_location(wh, name, flow, checkpoint_root))
        .queryName(f"{wh.name(name).table}__{flow}")
        .trigger(availableNow=True)
        .start()
    )


def stream_to_table(
    wh: Warehouse,
    stream: DataFrame,
    name,
    flow: str,
    partition_by: tuple[str, ...] = (),
    checkpoint_root: str | None = None,
    fmt: str | None = None,
) -> TableName:
    """Append all input available now to a table, stop once drained, and register it.

    A rerun resumes from the checkpoint and takes only input that arrived since.
    """
    written: list[int] = []
    query = start_flow(wh, stream, name, flow, partition_by, checkpoint_root, fmt, written=written)
    query.awaitTermination()
    n = register_streamed_table(wh, name, stream.schema, partition_by, fmt)
    wh.record_write(n, "streaming_append", flow, sum(written), table_name=n.table)
    return n


def fan_in(
    wh: Warehouse,
    flows: dict[str, DataFrame],
    name,
    partition_by: tuple[str, ...] = (),
    checkpoint_root: str | None = None,
    fmt: str | None = None,
) -> TableName:
    """Run several streaming flows into one table concurrently, each with its own checkpoint."""
    if not flows:
        raise ValueError("fan_in needs at least one flow")
    schemas = {f: s.schema for f, s in flows.items()}
    first = next(iter(schemas.values()))
    for f, s in schemas.items():
        if s != first:
            raise ValueError(f"flow {f} has schema {s.simpleString()}, expected {first.simpleString()}")
    written: dict[str, list[int]] = {f: [] for f in flows}
    queries = [
        start_flow(wh, s, name, f, partition_by, checkpoint_root, fmt, written=written[f]) for f, s in flows.items()
    ]
    try:
        for q in queries:
            q.awaitTermination()
    finally:  # if one flow fails, the others stop, and what was written can be read
        for q in queries:
            q.stop()
        n = register_streamed_table(wh, name, first, partition_by, fmt)
    for f in flows:
        wh.record_write(n, "streaming_append", f, sum(written[f]), table_name=n.table)
    return n


def is_streamed_table(wh: Warehouse, name) -> bool:
    """The table uses the flow/batch layout of streamed tables."""
    n = wh.name(name)
    return wh.exists(n) and wh.partition_columns(n)[:2] == list(LINEAGE_COLUMNS)


def append_batch(wh: Warehouse, df: DataFrame, name, flow: str, fmt: str | None = None) -> TableName:
    """Append a batch flow's rows to a streamed table, in that table's flow/batch layout.

    Each call writes a new batch folder (numbered by the current time in
    milliseconds), so, like any batch append, running it twice adds the rows
    twice; streamed batches of other flows are untouched.
    """
    _check_flow(flow)
    n = wh.name(name)
    parts = [c for c in wh.partition_columns(n) if c not in LINEAGE_COLUMNS]
    rows = write_batch(wh, df, n, flow, int(time.time() * 1000), tuple(parts), fmt)
    wh.record_write(n, "append", flow, rows, table_name=n.table)
    return n
