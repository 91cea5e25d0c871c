"""Loads with quarantine, loads that must pass checks, and changes over time."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from lakeprep.operators.history import changes
from lakeprep.sinks.checked import publish_checked
from lakeprep.sinks.warehouse import Warehouse


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse(spark, scratch, schema="loads_test", new=True)


# Made-up event lines, one per fault.
LINES = {
    '{"event_id": 1, "action": "late copy"}': "repeated",
    '{"event_id": 2, "duration_seconds": -5, "user": {"id": "u"}}': None,
    '{"event_id": 1.0}': "bad_number",
    '{"event_id": "1"}': "bad_number",
    '{"event_id": 1e0}': "bad_number",
    '{"event_id": 2147483648}': "bad_number",
    '{"event_id": 99999999999999999999999}': "bad_number",
    '{"event_id": 3, "duration_seconds": 0.5}': "bad_number",
    '{"event_id": 3, "duration_seconds": null}': None,
    '{"event_id": null, "duration_seconds": "x"}': "no_event_id",
    '{"action": "a"}': "no_event_id",
    '{"event_id": 4': "malformed",
    '[{"event_id": 4}]': "malformed",
    '{"event_id": true}': "bad_number",
}


def test_readers_never_see_a_load_that_fails_its_checks(spark, wh):
    load = lambda *rows: publish_checked(wh, spark.createDataFrame(rows, "a string, b int"), "checked", ("a", "b"))
    assert load(("x", 1), ("x", 2)) == (2, 0, 0, True)
    assert load(("y", 1), ("y", 1), (None, 1), (None, 1), ("z", None)) == (5, 3, 2, False)
    assert sorted(map(tuple, wh.table("checked").collect())) == [("x", 1), ("x", 2)]
    assert load(("y", 1)).published and wh.table("checked").count() == 1
    assert publish_checked(wh, spark.createDataFrame([], "a string, b int"), "checked", ("a",)) == (0, 0, 0, True)


def test_changes_match_a_walk_through_time(spark):
    random = Random(6)
    seen = [(key, datetime(2026, 1, 1) + timedelta(days=day), random.choice("ab")) for key in "pq" for day in sorted(random.sample(range(300), 120))]
    expected = [row for before, row in zip([(None,) * 3, *seen], seen) if (before[0], before[2]) != (row[0], row[2])]
    found = changes(spark.createDataFrame(seen, "k string, t timestamp, v string"), "k", "t", "v")
    assert sorted(map(tuple, found.select("k", F.col("t"), "v").collect())) == expected
