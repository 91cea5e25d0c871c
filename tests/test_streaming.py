"""Streams into tables: drain-and-stop, resume, fan-in, replayed batches, windows, documents, JSON."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeprep.session import local_path
from lakeprep.sinks.warehouse import SchemaChangeError, Warehouse
from lakeprep.streaming import jobs as sj
from lakeprep.streaming.sinks import append_batch, checkpoint_location, fan_in, stream_to_table

SCHEMA = "event_id BIGINT, flow STRING, status STRING, event_time TIMESTAMP"
T0 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def events(ids, flow="web_app", hours=0):
    return [(i, flow, "started", T0 + dt.timedelta(hours=hours, minutes=i % 50)) for i in ids]


@pytest.fixture()
def env(spark, scratch):
    return Warehouse(spark, scratch + "/wh", schema="stream_test", new=True), scratch + "/landing"


def stream(spark, folder):
    return sj.read_landing(spark, folder, SCHEMA, max_files_per_trigger=1)


def table_ids(wh, name):
    return sorted(r[0] for r in wh.table(name).select("event_id").collect())


def test_drain_stop_and_resume_exactly_once(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events(range(0, 10)))
    stream_to_table(wh, stream(spark, folder), "ev", flow="f")
    assert table_ids(wh, "ev") == list(range(10))
    land(spark, folder, "0002", events(range(10, 15)) + events([3]))
    stream_to_table(wh, stream(spark, folder), "ev", flow="f")
    stream_to_table(wh, stream(spark, folder), "ev", flow="f")
    assert table_ids(wh, "ev") == sorted(list(range(15)) + [3])


def test_partitioned_by_date(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events(range(5)) + events(range(5, 8), hours=24))
    sj.stream_events_to_table(wh, stream(spark, folder), "dated")
    t = wh.table("dated")
    assert sorted((r.event_date.isoformat(), r.n) for r in t.groupBy("event_date").agg(F.count("*").alias("n")).collect()) == [
        ("2026-03-01", 5), ("2026-03-02", 3)
    ]


def test_fan_in_with_own_checkpoints(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events(range(0, 6), "web_app") + events(range(6, 9), "lms_sync"))
    for _ in range(2):
        s = stream(spark, folder)
        fan_in(wh, {"web": s.filter("flow = 'web_app'"), "lms": s.filter("flow = 'lms_sync'")}, "fan")
    assert table_ids(wh, "fan") == list(range(9))
    for flow in ("web", "lms"):
        assert os.path.isdir(local_path(checkpoint_location(wh, "fan", flow)))


def test_replayed_batch_is_not_added_twice(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events(range(0, 4)))
    land(spark, folder, "0002", events(range(4, 8)))
    stream_to_table(wh, stream(spark, folder), "replayed", flow="f")
    commits = local_path(checkpoint_location(wh, "replayed", "f")) + "/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    stream_to_table(wh, stream(spark, folder), "replayed", flow="f")
    assert table_ids(wh, "replayed") == list(range(8))


def test_hourly_counts_keep_late_events_and_the_latest_hours(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events([1, 2, 3], hours=0))
    land(spark, folder, "0002", events([4], hours=10))
    land(spark, folder, "0003", events([5], hours=-5) + events([6], hours=20))
    counts = sj.stream_hourly_status_counts(wh, stream(spark, folder))
    got = sorted((r.window_start.hour, r.status, r.row_count) for r in counts.collect())
    assert got == [(5, "started", 1), (6, "started", 1), (10, "started", 3), (20, "started", 1)]
    land(spark, folder, "0004", events([7], hours=0))
    counts = sj.stream_hourly_status_counts(wh, stream(spark, folder))
    assert {r.window_start.hour: r.row_count for r in counts.collect()} == {5: 1, 6: 1, 10: 4, 20: 1}


def test_a_file_with_an_old_date_is_read(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events([1], hours=0))
    stream_to_table(wh, stream(spark, folder), "dated", flow="f")
    before = {str(p) for p in Path(local_path(folder)).rglob("*.parquet")}
    land(spark, folder, "0002", events([2], hours=0))
    for path in {str(p) for p in Path(local_path(folder)).rglob("*.parquet")} - before:
        month_ago = os.stat(path).st_mtime - 30 * 86400
        os.utime(path, (month_ago, month_ago))
    stream_to_table(wh, stream(spark, folder), "dated", flow="f")
    assert table_ids(wh, "dated") == [1, 2]


def test_a_new_column_becomes_readable_and_a_changed_type_is_refused(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events([1], hours=0))
    stream_to_table(wh, stream(spark, folder), "grown", flow="f")
    land(spark, folder, "0002", events([2], hours=0))
    stream_to_table(wh, stream(spark, folder).withColumn("added", F.lit("new")), "grown", flow="f")
    assert sorted((r.event_id, r.added) for r in wh.table("grown").collect()) == [(1, None), (2, "new")]
    with pytest.raises(SchemaChangeError):
        stream_to_table(wh, stream(spark, folder).withColumn("added", F.lit(1)), "grown", flow="f")


def test_document_stream_chunks_each_file_once(spark, env):
    wh, folder = env
    schema = "path STRING, modified_at TIMESTAMP, length BIGINT, pages ARRAY<STRING>"
    files = [
        ("/lake/raw/pdfs/a.pdf", T0, 10, ["x" * 1000]),
        ("/lake/raw/pdfs/b.pdf", T0, 10, None),
        ("/lake/raw/pdfs/archive/c.pdf", T0, 10, ["ignored"]),
    ]
    spark.createDataFrame(files[:2], schema).coalesce(1).write.parquet(f"{folder}/0001")
    spark.createDataFrame(files[2:], schema).coalesce(1).write.parquet(f"{folder}/0002")
    for _ in range(2):
        s = sj.read_landing(spark, folder, schema, max_files_per_trigger=1)
        sj.ingest_document_stream(wh, s, name="doc_chunks", unreadable_name="doc_bad")
    got = sorted((r.chunk_id, r.source, len(r.text)) for r in wh.table("doc_chunks").collect())
    assert got == [(0, "a.pdf", 500), (1, "a.pdf", 500), (2, "a.pdf", 160)]
    assert [r.path for r in wh.table("doc_bad").collect()] == ["/lake/raw/pdfs/b.pdf"]


def test_json_stream_flattens_with_declared_schema(spark, env):
    wh, folder = env
    schema = "file_name STRING, line_no BIGINT, file_modified_at TIMESTAMP, line STRING"
    lines = [  # made-up event lines for the test, one of them truncated
        ("f1.json", 0, T0, '{"event_id": 1, "user": {"id": "u-1", "department": "Ops & Risk"}, "action": "a"}'),
        ("f1.json", 1, T0, '{"event_id": 2, "action": "b", "duration_seconds": 5, "client": {"app": "x"}}'),
        ("f1.json", 2, T0, '{"event_id": 3, "act'),
        ("f1.json", 3, T0, "   "),
    ]
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{folder}/0001")
    sj.stream_json_to_table(wh, sj.read_landing(spark, folder, schema), name="json_flat")
    flat = wh.table("json_flat").select("event_id", "user_id", "department", "action", "duration_seconds")
    got = sorted([tuple(r) for r in flat.collect()], key=str)
    assert got == sorted([(1, "u-1", "Ops & Risk", "a", None), (2, None, None, "b", 5),
                          (None, None, None, None, None)], key=str)


def test_stream_runs_are_recorded_in_the_write_history(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events(range(0, 5)))
    land(spark, folder, "0002", events(range(5, 7)))
    stream_to_table(wh, stream(spark, folder), "audited_stream", flow="f")
    stream_to_table(wh, stream(spark, folder), "audited_stream", flow="f")
    hist = [tuple(r) for r in wh.history("audited_stream").orderBy("version").select(
        "version", "operation", "flow", "num_rows").collect()]
    assert hist == [(0, "streaming_append", "f", 7), (1, "streaming_append", "f", 0)]


def test_stream_continues_a_partitioned_batch_table(spark, env):
    wh, folder = env
    day = F.to_date("event_time").alias("day")
    history = spark.createDataFrame([*events(range(5)), (5, "web_app", "started", None)], SCHEMA).select("*", day)
    wh.overwrite(history, "joined", partition_by=("day",))
    land(spark, folder, "0001", events(range(10, 13), hours=24) + [(13, "web_app", "started", None)])
    dated = stream(spark, folder).select("*", day)
    stream_to_table(wh, dated, "joined", flow="live", partition_by=("day",))
    append_batch(wh, history.filter("event_id = 2"), "joined", flow="late")
    stream_to_table(wh, dated, "joined", flow="live", partition_by=("day",))
    assert table_ids(wh, "joined") == [0, 1, 2, 2, 3, 4, 5, 10, 11, 12, 13]
    assert sorted(r[0] for r in wh.table("joined").filter("day IS NULL").select("event_id").collect()) == [5, 13]
    assert {r.flow_id for r in wh.table("joined").select("flow_id").distinct().collect()} == {"batch", "live", "late"}


def test_stream_continues_created_and_plain_batch_tables(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events(range(10, 13)))
    rows = spark.createDataFrame(events(range(3)), SCHEMA)
    wh.overwrite(rows, "plain")
    wh.create_table("typed", rows.schema)
    wh.insert(rows, "typed")
    for name in ("plain", "typed"):
        stream_to_table(wh, stream(spark, folder), name, flow="live")
        assert table_ids(wh, name) == [0, 1, 2, 10, 11, 12]
        wh.overwrite(rows, name)
        assert table_ids(wh, name) == [0, 1, 2]


def test_unfit_stream_is_refused_before_it_takes_input(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events(range(4)))
    wh.overwrite(spark.createDataFrame(events([9]), SCHEMA), "strict", partition_by=("status",))
    with pytest.raises(SchemaChangeError):
        stream_to_table(wh, stream(spark, folder), "strict", flow="live")
    with pytest.raises(SchemaChangeError):
        stream_to_table(wh, stream(spark, folder).withColumn("event_id", F.col("event_id").cast("string")), "strict", flow="live", partition_by=("status",))
    assert table_ids(wh, "strict") == [9]
    stream_to_table(wh, stream(spark, folder), "strict", flow="live", partition_by=("status",))
    assert table_ids(wh, "strict") == [0, 1, 2, 3, 9]


def test_stream_gains_a_column_in_orc(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events(range(3)))
    stream_to_table(wh, stream(spark, folder).drop("flow"), "wider", flow="live", fmt="orc")
    land(spark, folder, "0002", events(range(3, 5)))
    stream_to_table(wh, stream(spark, folder), "wider", flow="live")
    assert sorted((r.event_id, r.flow) for r in wh.table("wider").collect()) == [(0, None), (1, None), (2, None), (3, "web_app"), (4, "web_app")]
    assert wh.table_format("wider") == "orc"
    with pytest.raises(SchemaChangeError):
        stream_to_table(wh, stream(spark, folder).withColumn("flow", F.lit(1)), "wider", flow="live")


def test_later_session_finds_the_batches_of_a_lost_catalog(spark, env):
    wh, folder = env
    land(spark, folder, "0001", events(range(3)))
    stream_to_table(wh, stream(spark, folder), "kept", flow="live")
    spark.sql(f"DROP TABLE {wh.name('kept').sql}")
    later = Warehouse(spark, wh.root, schema="stream_test")
    land(spark, folder, "0002", events([7]))
    stream_to_table(later, stream(spark, folder), "kept", flow="live")
    assert table_ids(later, "kept") == [0, 1, 2, 7]
