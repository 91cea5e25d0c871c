"""Overwrites, merges, erasure, compaction and document sync on stored tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeprep.jobs.document_jobs import sync_documents
from lakeprep.jobs.learning_jobs import update_learner_progress
from lakeprep.session import local_path
from lakeprep.sinks.changes import compact_files, data_files, erase_rows, merge_latest
from lakeprep.sinks.warehouse import SchemaChangeError, Warehouse, checksum
from lakeprep.streaming.sinks import stream_to_table


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse(spark, scratch, schema="changes_test", new=True)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stored_rows(spark, wh, name):
    """All rows in any file below the table's folder, read without the catalog."""
    found = [os.path.join(d, f) for d, _, files in os.walk(local_path(wh.location(name))) for f in files if f.endswith(".parquet")]
    return spark.read.parquet(*found)


def test_overwriting_a_created_an_inserted_and_a_streamed_table_keeps_the_new_rows(spark, wh, scratch):
    wh.create_table("created", "id BIGINT")
    wh.overwrite(spark.range(3), "created")
    wh.create_table("inserted", "id BIGINT")
    wh.insert_values([(7,)], "inserted")
    wh.overwrite(spark.range(3), "inserted")
    spark.range(5).write.parquet(scratch + "/landing/1")
    stream = spark.readStream.schema("id BIGINT").option("recursiveFileLookup", "true").parquet(scratch + "/landing")
    stream_to_table(wh, stream, "streamed", "f", checkpoint_root=scratch + "/checkpoints")
    wh.overwrite(spark.range(3), "streamed")
    for name in ("created", "inserted", "streamed"):
        assert rows(wh.table(name)) == [(0,), (1,), (2,)]
        wh.overwrite(spark.range(2), name)
        assert rows(wh.table(name)) == [(0,), (1,)]
        assert stored_rows(spark, wh, name).count() == 2


def test_a_stream_with_other_partitions_is_refused_before_it_takes_input(spark, wh, scratch):
    wh.overwrite(spark.range(1).withColumn("part", F.lit(1)), "batch_table", partition_by=("part",))
    spark.range(5).write.parquet(scratch + "/landing/1")
    stream = spark.readStream.schema("id BIGINT").option("recursiveFileLookup", "true").parquet(scratch + "/landing")
    with pytest.raises(SchemaChangeError):
        stream_to_table(wh, stream, "batch_table", "f", checkpoint_root=scratch + "/checkpoints")
    assert rows(wh.table("batch_table")) == [(0, 1)]
    wh.drop("batch_table")
    stream_to_table(wh, stream, "batch_table", "f", checkpoint_root=scratch + "/checkpoints")
    assert wh.table("batch_table").count() == 5


def test_merge_keeps_the_latest_row_per_key_in_any_order_of_delivery(spark, wh):
    schema = "k STRING, at INT, v STRING"
    early = spark.createDataFrame([("a", 1, "old"), (None, 1, "none"), ("b", 5, "kept"), ("a", 1, "old")], schema)
    late = spark.createDataFrame([("a", 2, "new"), ("b", 4, "late"), ("c", 1, None), (None, 1, "none")], schema)
    for name, deliveries in {"one_way": [early, late, late], "other_way": [late, early], "at_once": [early.union(late)]}.items():
        for delivery in deliveries:
            merge_latest(wh, delivery, name, ("k",), ("at",), buckets=3)
        assert rows(wh.table(name).select("k", "at", "v")) == sorted([("a", 2, "new"), ("b", 5, "kept"), ("c", 1, None), (None, 1, "none")], key=str)


def test_merge_leaves_other_buckets_alone(spark, wh):
    merge_latest(wh, spark.range(50).withColumn("v", F.lit(1)), "m", ("id",), ("v",), buckets=8)
    files = lambda: {r.path for r in wh.table("m").select(F.col("_metadata.file_path").alias("path")).distinct().collect()}
    before = files()
    merge_latest(wh, spark.range(1).withColumn("v", F.lit(2)), "m", ("id",), ("v",), buckets=8)
    assert len(before - files()) == 1
    assert wh.table("m").count() == 50


def test_learner_progress_ignores_case_replays_and_late_events(spark, wh):
    day = lambda d: datetime(2026, 1, d)
    schema = "learner_id STRING, topic STRING, status STRING, event_time TIMESTAMP, arrived_at TIMESTAMP, event_id BIGINT, progress_pct DOUBLE"
    first = spark.createDataFrame([("u", " Maps\t", "Started", day(3), day(3), 1, 10.0), ("u", None, "ready", day(1), day(1), 2, None)], schema)
    second = spark.createDataFrame([("u", "maps", "failed", day(2), day(9), 3, 5.0), ("u", "MAPS", "completed", day(3), day(9), 4, None)], schema)
    for delivery in (first, second, second):
        update_learner_progress(wh, delivery)
    got = rows(wh.table("learner_progress").select("topic", "status", "progress_pct"))
    assert got == [("maps", "completed", None), (None, "ready", None)]


def test_erased_rows_are_in_no_file(spark, wh):
    people = spark.range(40).select("id", F.when(F.col("id") % 10 > 0, (F.col("id") % 4).cast("string")).alias("who"), (F.col("id") % 5).cast("int").alias("part"))
    wh.overwrite(people, "people", partition_by=("part",))
    expected = people.filter("who = '3'").count()
    assert erase_rows(wh, "people", F.col("who") == "3") == expected > 0
    assert erase_rows(wh, "people", F.col("who") == "3") == 0
    assert wh.table("people").count() == 40 - expected == stored_rows(spark, wh, "people").count()
    assert stored_rows(spark, wh, "people").filter("who = '3'").count() == 0
    assert erase_rows(wh, "people", F.col("part") == 1) > 0  # a partition that becomes empty
    assert wh.table("people").filter("part = 1").count() == 0


def test_compaction_merges_files_and_later_appends_are_read(spark, wh):
    day = spark.range(30).select("id", F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 3).cast("int")).alias("day"))
    for _ in range(3):
        wh.append(day, "days", partition_by=("day",))
    before = rows(wh.table("days"))
    assert compact_files(wh, "days") == 3
    assert {r.files for r in data_files(wh, "days").collect()} == {1}
    assert rows(wh.table("days")) == before
    assert compact_files(wh, "days") == 0
    wh.append(day, "days")
    assert wh.table("days").count() == 120
    assert compact_files(wh, "days", most_bytes=1) == 0  # every file is larger than that already
    wh.overwrite(day, "days", partition_by=("day",))
    assert stored_rows(spark, wh, "days").count() == 30


def test_a_replacement_with_other_rows_than_expected_changes_nothing(spark, wh):
    wh.overwrite(spark.range(6).withColumn("part", F.lit(1)), "checked", partition_by=("part",))
    table = wh.table("checked")
    expected = tuple(table.agg(*checksum(table.columns)).first())
    with pytest.raises(ValueError):
        wh.replace_partitions(table.filter("id > 0"), "checked", [(1,)], expected=expected)
    assert wh.table("checked").count() == 6 == stored_rows(spark, wh, "checked").count()


def test_document_sync_follows_new_changed_and_deleted_files(spark, wh):
    schema = "path STRING, modified_at TIMESTAMP, length BIGINT, pages ARRAY<STRING>"
    at = lambda name, pages: (f"/lake/raw/pdfs/{name}.pdf", datetime(2026, 1, 1), 1, pages)
    first = [at("same", ["one", None]), at("changed", ["x" * 1200]), at("deleted", ["gone"]), at("broken", None)]
    second = [at("same", [" one ", ""]), at("changed", ["short"]), at("new", ["fresh"]), at("broken", None), at("blank", [" "])]
    sync_documents(wh, spark.createDataFrame(first, schema), run=1)
    for run in (2, 3):
        sync_documents(wh, spark.createDataFrame(second, schema), run=run)
        got = rows(wh.table("synced_pdf_chunks").select("source", "chunk_id", "text", "loaded_run"))
        assert got == [("changed.pdf", 0, "short", 2), ("new.pdf", 0, "fresh", 2), ("same.pdf", 0, "one", 1)]
    assert rows(wh.table("unreadable_pdf_files").select("path")) == [("/lake/raw/pdfs/broken.pdf",)]


def test_erasure_reaches_rows_without_a_partition_value(spark, scratch):
    wh = Warehouse(spark, scratch, schema="null_parts", new=True)
    rows = [(1, None), (2, None), (3, True), (1, True), (1, False)]
    wh.overwrite(spark.createDataFrame(rows, "id INT, part BOOLEAN"), "t", partition_by=("part",))
    assert erase_rows(wh, "t", F.col("id") == 1) == 3
    assert sorted(r.id for r in wh.table("t").collect()) == [2, 3]
