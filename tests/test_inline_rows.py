"""Seed rows: declared types are enforced, inferred types come from every row."""

import pytest

from lakeprep.sources.inline import inferred_rows, typed_rows
from lakeprep.sinks.warehouse import Warehouse
from lakeprep.sources.tables import scan_path

DDL = "event_id BIGINT, topic STRING, status STRING"


def test_typed_rows_keep_values_and_nulls(spark):
    rows = [(1, " Spark ", "ready"), (1, " Spark ", "ready"), (2, None, "")]
    df = typed_rows(spark, rows, DDL)
    assert [f.simpleString() for f in df.schema.fields] == ["event_id:bigint", "topic:string", "status:string"]
    assert [tuple(r) for r in df.collect()] == rows


@pytest.mark.parametrize("bad", [[(1, "a")], [(2**63, "a", "b")], [("x", "a", "b")]])
def test_typed_rows_reject_bad_tuples(spark, bad):
    with pytest.raises(Exception):
        typed_rows(spark, bad, DDL)


def test_typed_rows_from_a_distributed_source_are_checked_in_tasks(spark):
    rdd = spark.sparkContext.parallelize([(1, "a", "b"), (2, "c")], 2)
    with pytest.raises(Exception):
        typed_rows(spark, rdd, DDL).collect()


def test_inferred_rows_sort_keys_and_fill_missing(spark):
    dicts = [{"text": "a", "source": "s", "chunk_id": 1}, {"source": "t"}, {"chunk_id": 2, "text": None}]
    for rows in (dicts, spark.sparkContext.parallelize(dicts, 2)):
        df = inferred_rows(spark, rows)
        assert [f.simpleString() for f in df.schema.fields] == ["chunk_id:bigint", "source:string", "text:string"]
        assert sorted(map(str, (tuple(r) for r in df.collect()))) == sorted(
            map(str, [(1, "s", "a"), (None, "t", None), (2, None, None)])
        )


def test_schema_comment_and_partitioned_folder_read(spark, scratch):
    wh = Warehouse(spark, scratch, schema="inline_test", new=True)
    wh.create_schema("inline_test_commented", comment="Seed tables for checks")
    desc = {r[0]: r[1] for r in spark.sql("DESCRIBE SCHEMA EXTENDED inline_test_commented").collect()}
    assert desc.get("Comment") == "Seed tables for checks"
    wh.overwrite(typed_rows(spark, [(1, "a", "x"), (2, "b", "y")], DDL), "by_status", partition_by=("status",))
    back = scan_path(spark, wh.registered_location("by_status"))
    assert sorted(tuple(r) for r in back.select("event_id", "topic", "status").collect()) == [
        (1, "a", "x"), (2, "b", "y")
    ]
