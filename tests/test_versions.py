"""Tables that keep their earlier versions."""

import pytest

from lakeprep.sinks.versions import read_version, restore_version, write_version
from lakeprep.sinks.warehouse import SchemaChangeError, Warehouse


def ids(df):
    return sorted(r.id for r in df.collect())


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse(spark, scratch, schema="versions_test", new=True)


def test_earlier_versions_stay_readable_and_come_back(spark, wh):
    write_version(wh, spark.range(3), "t", "overwrite")
    write_version(wh, spark.range(3, 5), "t")
    write_version(wh, spark.range(9, 10), "t", "overwrite")
    assert ids(wh.table("t")) == [9]
    restore_version(wh, "t", 1)
    assert ids(wh.table("t")) == [0, 1, 2, 3, 4]
    write_version(wh, spark.range(7, 8), "t")
    versions = [[0, 1, 2], [0, 1, 2, 3, 4], [9], [0, 1, 2, 3, 4], [0, 1, 2, 3, 4, 7]]
    assert [ids(read_version(wh, "t", v)) for v in range(5)] == versions
    written = [(r.version, r.operation, r.num_rows) for r in wh.history("t").orderBy("version").collect()]
    assert written == [(0, "overwrite", 3), (1, "append", 2), (2, "overwrite", 1), (3, "restore to version 1", 5), (4, "append", 1)]


def test_an_unknown_version_is_an_error_and_changes_nothing(spark, wh):
    write_version(wh, spark.range(2), "t")
    for version in (1, -1):
        with pytest.raises(ValueError):
            restore_version(wh, "t", version)
    assert ids(wh.table("t")) == [0, 1] and wh.history("t").count() == 1


def test_a_table_can_be_overwritten_from_itself_and_gains_columns(spark, wh):
    write_version(wh, spark.range(4), "t")
    write_version(wh, wh.table("t").filter("id > 1").selectExpr("*", "id * 2 AS twice"), "t", "overwrite")
    assert sorted((r.id, r.twice) for r in wh.table("t").collect()) == [(2, 4), (3, 6)]
    assert sorted((r.id, r.twice) for r in read_version(wh, "t", 0).collect()) == [(i, None) for i in range(4)]
    with pytest.raises(SchemaChangeError):
        write_version(wh, spark.sql("SELECT 'x' AS id"), "t", "overwrite")


def test_versions_without_rows(spark, wh):
    write_version(wh, spark.range(0), "t")
    write_version(wh, spark.range(1), "t")
    restore_version(wh, "t", 0)
    assert ids(wh.table("t")) == [] and ids(read_version(wh, "t", 1)) == [0]


def test_a_write_that_was_never_recorded_is_undone_by_the_next(spark, wh, monkeypatch):
    write_version(wh, spark.range(2), "t")
    with monkeypatch.context() as broken:
        broken.setattr(wh, "record_write", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write_version(wh, spark.range(50, 53), "t", "overwrite")
    write_version(wh, spark.range(5, 6), "t")
    assert ids(wh.table("t")) == [0, 1, 5]
