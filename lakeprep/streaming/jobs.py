"""Structured Streaming jobs: events, documents and JSON lines landing as files.

Every job reads a folder of landed files as a stream, processes all input
available when it starts (``availableNow``), writes each micro-batch exactly
once into a catalog table (see ``lakeprep.streaming.sinks``), stops, and
registers the table. A rerun resumes from the flow's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.dates import utc_date
from lakeprep.operators import documents as doc_ops
from lakeprep.operators import nested
from lakeprep.sinks.warehouse import TableName, Warehouse
from lakeprep.sources.json_lines import parse_json_lines
from lakeprep.streaming.sinks import (
    checkpoint_location,
    fan_in,
    register_streamed_table,
    start_flow,
    stream_to_table,
    write_batch,
)

# Declared schema of a landed JSON event line (fields sorted by name).
EVENT_JSON_SCHEMA = (
    "STRUCT<_corrupt_record: STRING, action: STRING, duration_seconds: BIGINT, event_id: BIGINT, "
    "tags: ARRAY<STRING>, ts: STRING, user: STRUCT<department: STRING, id: STRING>>"
)


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """A stream of the files landing in ``folder`` (and its subfolders), oldest first.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    taken in several batches of bounded size rather than one huge one. Files
    count as new whatever their date; by default Spark would skip those dated a
    week before the newest.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_events_to_table(
    wh: Warehouse,
    events: DataFrame,
    name: str = "streamed_topic_events",
    flow: str = "topic_events",
    checkpoint_root: str | None = None,
) -> TableName:
    """Append the events stream plus ``event_date`` to a table partitioned by that date."""
    dated = events.withColumn("event_date", utc_date("event_time"))
    return stream_to_table(wh, dated, name, flow, partition_by=("event_date",), checkpoint_root=checkpoint_root)


def hourly_status_counts(events: DataFrame, ts: str = "event_time") -> DataFrame:
    """Counts per hour of event time and status."""
    counts = events.groupBy(F.window(ts, "1 hour").alias("window"), "status").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "status", "row_count")


def stream_hourly_status_counts(
    wh: Warehouse,
    events: DataFrame,
    name: str = "hourly_status_counts",
    flow: str = "hourly_counts",
    checkpoint_root: str | None = None,
) -> DataFrame:
    """Hourly counts of all events delivered so far, however late they came.

    Each micro-batch adds its own counts to the table, and a read sums them up.
    No event is too late to be counted, no state is kept between batches, and
    the latest hours are there as well.
    """
    written: list[int] = []

    def count(batch: DataFrame, batch_id: int) -> None:
        written.append(write_batch(wh, hourly_status_counts(batch), name, flow, batch_id))

    start_flow(wh, events, name, flow, checkpoint_root=checkpoint_root, process=count, checked=False).awaitTermination()
    n = register_streamed_table(wh, name, hourly_status_counts(wh.spark.createDataFrame([], events.schema)).schema)
    wh.record_write(n, "streaming_append", flow, sum(written), table_name=n.table)
    return wh.table(n).groupBy("window_start", "window_end", "status").agg(F.sum("row_count").alias("row_count"))


def fan_in_events(
    wh: Warehouse,
    events: DataFrame,
    flows: tuple[str, ...],
    name: str = "fan_in_events",
    checkpoint_root: str | None = None,
) -> TableName:
    """One streaming flow per ``flow`` value, each with its own checkpoint, into one table."""
    streams = {f: events.filter(F.col("flow") == f) for f in flows}
    return fan_in(wh, streams, name, checkpoint_root=checkpoint_root)


def ingest_document_stream(
    wh: Warehouse,
    files: DataFrame,
    name: str = "streamed_pdf_chunks",
    unreadable_name: str = "streamed_unreadable_pdf_files",
    flow: str = "pdf_landing",
    folder: str = doc_ops.DEFAULT_FOLDER,
    size: int = 500,
    overlap: int = 80,
    checkpoint_root: str | None = None,
) -> TableName:
    """Chunk each newly landed PDF file once and append its chunks; unreadable files go to a side table.

    A file arrives whole in one micro-batch, so chunk ids restart at 0 per
    document exactly as in batch ingestion. No fallback document is added.
    """
    chunk_schema = T.StructType(
        [T.StructField("chunk_id", T.LongType()), T.StructField("source", T.StringType()),
         T.StructField("text", T.StringType())]
    )
    bad_schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("error", T.StringType())])

    written = {"chunks": 0, "unreadable": 0}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            stages = doc_ops.prepare_documents(batch, folder, size, overlap, fallback_text=None)
            written["chunks"] += write_batch(wh, stages.chunks, name, flow, batch_id)
            written["unreadable"] += write_batch(wh, stages.unreadable, unreadable_name, flow, batch_id)
        finally:
            batch.unpersist()

    query = (
        files.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location(wh, name, flow, checkpoint_root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    bad = register_streamed_table(wh, unreadable_name, bad_schema)
    wh.record_write(bad, "streaming_append", flow, written["unreadable"], table_name=bad.table)
    n = register_streamed_table(wh, name, chunk_schema)
    wh.record_write(n, "streaming_append", flow, written["chunks"], table_name=n.table)
    return n


def flatten_json_stream(lines: DataFrame, schema: str = EVENT_JSON_SCHEMA) -> DataFrame:
    """Parse streamed JSON lines with a declared schema and flatten them."""
    return nested.flatten(parse_json_lines(lines, schema))


def stream_json_to_table(
    wh: Warehouse,
    lines: DataFrame,
    name: str = "streamed_json_events",
    flow: str = "json_landing",
    schema: str = EVENT_JSON_SCHEMA,
    checkpoint_root: str | None = None,
) -> TableName:
    """Append flattened events of every newly landed JSON line, each file once."""
    return stream_to_table(wh, flatten_json_stream(lines, schema), name, flow, checkpoint_root=checkpoint_root)
