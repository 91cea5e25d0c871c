"""Declared datasets: order, checks before writing, reruns, scoped settings, views."""

import os

import pytest
from pyspark.sql import functions as F
from lakeprep.session import local_path
from lakeprep.sinks.warehouse import Warehouse


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse(spark, scratch, schema="ds_test", new=True)


def readings(spark):
    """Six readings of two stations, the squares of 1 to 6 degrees."""
    return spark.range(1, 7).select("id", (F.col("id") % 2).alias("station"), (F.col("id") * F.col("id")).alias("degrees"))


def test_stream_without_input_registers_an_empty_table(spark, wh, scratch):
    folder = scratch + "/empty_landing"
    os.makedirs(local_path(folder))
    stream = spark.readStream.schema(readings(spark).schema).parquet(folder)
    from lakeprep.streaming.sinks import stream_to_table

    stream_to_table(wh, stream, "never_fed", flow="f", checkpoint_root=scratch + "/checkpoints")
    assert wh.table("never_fed").count() == 0


def test_status_count_job_is_identical_on_rerun(spark, wh, data_root):
    from lakeprep.jobs.common import table
    from lakeprep.jobs.event_jobs import status_count_job

    events = table(spark, f"{data_root}/odd", "topic_events")
    results = []
    for _ in range(2):
        status_count_job(wh, events).run()
        results.append(sorted(map(str, (tuple(r) for r in wh.table("topic_status_counts").collect()))))
    assert results[0] == results[1]
    assert sum(int(r.row_count) for r in wh.table("topic_status_counts").collect()) == events.count()
