"""Table writes, registration, evolution, history, names and removal."""

import os

import pytest
from pyspark.sql import functions as F

from lakeprep.session import local_path
from lakeprep.sinks.warehouse import SchemaChangeError, SelfReadError, Warehouse, split_name


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse(spark, scratch, schema="wh_test", new=True)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_overwrite_twice_holds_rows_once(spark, wh):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id BIGINT, v STRING")
    wh.overwrite(df, "t1")
    wh.overwrite(df, "t1")
    assert rows(wh.table("t1")) == [(1, "a"), (2, "b"), (2, "b")]


def test_append_is_not_idempotent_and_creates(spark, wh):
    df = spark.createDataFrame([(1,)], "id BIGINT")
    wh.append(df, "t2")
    wh.append(df, "t2")
    assert rows(wh.table("t2")) == [(1,), (1,)]


def test_self_read_is_refused_by_name_and_path(spark, wh):
    wh.overwrite(spark.createDataFrame([(1,)], "id BIGINT"), "t3")
    with pytest.raises(SelfReadError):
        wh.overwrite(wh.table("t3").withColumn("id", F.col("id") + 1), "t3")
    with pytest.raises(SelfReadError):
        wh.overwrite(spark.read.parquet(wh.registered_location("t3")), "t3")
    assert rows(wh.table("t3")) == [(1,)]


def test_schema_evolution_and_type_change(spark, wh):
    wh.append(spark.createDataFrame([(1,)], "id BIGINT"), "t4")
    wh.append(spark.createDataFrame([(2, "x")], "id BIGINT, extra STRING"), "t4")
    assert rows(wh.table("t4")) == [(1, None), (2, "x")]
    with pytest.raises(SchemaChangeError):
        wh.append(spark.createDataFrame([("3",)], "id STRING"), "t4")
    assert wh.table("t4").count() == 2


def test_partitioned_table_prunes_partitions(spark, wh):
    df = spark.createDataFrame([(i, f"f{i % 3}") for i in range(30)], "id BIGINT, flow STRING")
    wh.overwrite(df, "t5", partition_by=("flow",))
    t = wh.table("t5")
    assert t.count() == 30
    sel = t.filter(F.col("flow") == "f1")
    assert sel.count() == 10
    assert all("flow=f1" in f for f in sel.inputFiles())
    assert "PartitionFilters: [isnotnull(flow" in sel._jdf.queryExecution().executedPlan().toString()


def test_format_is_registered_as_written(spark, wh):
    df = spark.createDataFrame([(1, "a")], "id BIGINT, v STRING")
    wh.overwrite(df, "t6", fmt="orc")
    provider = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('t6').sql}").collect()
                if r.col_name == "Provider"][0].data_type
    assert provider.lower() == "orc"
    assert rows(wh.table("t6")) == [(1, "a")]


def test_names_are_completed_and_quoted(spark, wh):
    assert split_name("c.s.t") == ["c", "s", "t"] and split_name("`a.b`.t") == ["a.b", "t"]
    df = spark.createDataFrame([(1,)], "id BIGINT")
    n = wh.overwrite(df, "2026_t")
    for form in ("2026_t", "wh_test.2026_t", "spark_catalog.wh_test.2026_t"):
        assert rows(wh.table(form)) == [(1,)]
    assert wh.location("2026_t").endswith("/spark_catalog/wh_test/2026_t")
    assert wh.location("c1.s.t") != wh.location("c2.s.t")
    assert str(n) == "spark_catalog.wh_test.2026_t"


def test_history_versions(spark, wh):
    df = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    wh.overwrite(df, "t7", flow="f0")
    wh.append(df.limit(1), "t7", flow="f1")
    wh.overwrite(df, "t7", flow="f2")
    h = [tuple(r) for r in wh.history("t7").orderBy("version").collect()]
    assert [(r[0], r[1], r[2], r[3], r[4]) for r in h] == [
        ("t7", 0, "overwrite", "f0", 2), ("t7", 1, "append", "f1", 1), ("t7", 2, "overwrite", "f2", 2)
    ]
    assert h[0][5] <= h[1][5] <= h[2][5]


def test_typed_table_and_inserts(spark, wh):
    wh.create_table("t8", "event_id BIGINT, topic STRING")
    wh.insert_values([(1, "a")], "t8")
    wh.create_table("t8", "event_id BIGINT, topic STRING")
    assert rows(wh.table("t8")) == [(1, "a")]
    with pytest.raises(Exception):
        wh.insert_values([("not a number", "b")], "t8")
    with pytest.raises(Exception):
        wh.insert(spark.createDataFrame([("12x", "c")], "event_id STRING, topic STRING"), "t8")
    assert rows(wh.table("t8")) == [(1, "a")]


def test_drop_keeps_files_and_purge_deletes_own_folder(spark, wh):
    df = spark.createDataFrame([(1,)], "id BIGINT")
    wh.overwrite(df, "t9")
    wh.drop("t9")
    wh.drop("t9")
    assert "t9" not in [r.table_name for r in wh.tables().collect()]
    wh.register("t9")
    assert rows(wh.table("t9")) == [(1,)]
    loc = local_path(wh.location("t9"))
    wh.drop("t9", purge=True)
    assert not os.path.exists(loc)
    assert os.path.exists(local_path(wh.root))


def test_purge_of_a_foreign_folder_is_refused_and_keeps_the_table(spark, wh, scratch):
    other = Warehouse(spark, scratch + "-other", schema="wh_test", new=True)
    other.overwrite(spark.createDataFrame([(1,)], "id BIGINT"), "t10")
    mine = Warehouse(spark, scratch + "-other", schema="wh_test")
    with pytest.raises(PermissionError):
        mine.drop("t10", purge=True)
    assert rows(mine.table("t10")) == [(1,)]


def test_append_and_create_keep_rows_stored_elsewhere(spark, wh, scratch):
    df = spark.createDataFrame([(1,)], "id BIGINT")
    wh.overwrite(df, "t20")
    other = Warehouse(spark, scratch + "-second", schema="wh_test")
    other.append(df, "T20")
    other.create_table("t20", "id BIGINT")
    assert rows(wh.table("t20")) == [(1,), (1,)]


def test_failed_overwrite_keeps_the_old_rows(spark, wh):
    wh.overwrite(spark.createDataFrame([(1,)], "id BIGINT"), "t21")
    with pytest.raises(Exception):
        wh.overwrite(spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop")).cast("bigint")).otherwise(F.col("id")).alias("id")), "t21")
    assert rows(wh.table("t21")) == [(1,)]


def test_self_reads_in_subqueries_and_cached_data_are_refused(spark, wh):
    wh.overwrite(spark.createDataFrame([(1,)], "id BIGINT"), "t22")
    name = wh.name("t22").sql
    inside = spark.sql(f"SELECT id FROM range(5) WHERE id IN (SELECT id FROM {name})")
    cached = wh.table("t22").cache()
    cached.count()
    for query in (inside, cached):
        with pytest.raises(SelfReadError):
            wh.overwrite(query, "t22")
    cached.unpersist()


def test_partition_values_keep_their_type_and_empty_ones_are_refused(spark, wh):
    wh.overwrite(spark.createDataFrame([(1, "007"), (2, "010"), (3, None)], "id BIGINT, code STRING"), "t23", partition_by=("code",))
    assert rows(wh.table("t23"), "id", "code") == [(1, "007"), (2, "010"), (3, None)]
    with pytest.raises(Exception, match="empty string"):
        wh.overwrite(spark.createDataFrame([(1, "")], "id BIGINT, code STRING"), "t23", partition_by=("code",))


def test_insert_refuses_misfits_with_ansi_off(spark, wh):
    wh.create_table("t24", "id BIGINT")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            wh.insert(spark.createDataFrame([("12x",)], "id STRING"), "t24")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert rows(wh.table("t24")) == []


def test_list_catalog_and_describe(spark, wh):
    wh.overwrite(spark.createDataFrame([(1, ["a"])], "id BIGINT, tags ARRAY<STRING>"), "t11")
    spark.range(1).createOrReplaceTempView("tmp_listed_view")
    listing = wh.list_catalog().collect()
    assert ("wh_test", "t11", False) in [tuple(r) for r in listing]
    assert [tuple(r) for r in listing].count(("", "tmp_listed_view", True)) == 1
    assert [tuple(r) for r in wh.describe("t11").collect()] == [("id", "bigint"), ("tags", "array<string>")]


def test_append_keeps_the_tables_format(spark, wh):
    df = spark.createDataFrame([(1, "a")], "id BIGINT, v STRING")
    wh.overwrite(df, "t12", fmt="orc")
    wh.append(df, "t12")
    assert wh.table_format("t12") == "orc"
    assert rows(wh.table("t12")) == [(1, "a"), (1, "a")]
    fresh = Warehouse(spark, wh.root, schema="wh_test")
    fresh.append(df, "t12")
    assert rows(fresh.table("t12")) == [(1, "a")] * 3


def test_append_with_other_partitioning_is_refused(spark, wh):
    df = spark.createDataFrame([(1, "a")], "id BIGINT, flow STRING")
    wh.overwrite(df, "t13", partition_by=("flow",))
    with pytest.raises(SchemaChangeError):
        wh.append(df, "t13", partition_by=("id",))
    wh.append(df, "t13")
    assert rows(wh.table("t13"), "id", "flow") == [(1, "a"), (1, "a")]
