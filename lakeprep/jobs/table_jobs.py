"""Table management jobs: overwrite, append, partition, format, evolve, register, drop, list.

Each job writes under a fresh warehouse folder, registers what it wrote in the
session catalog and returns the result read back by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.jobs.common import SCHEMA, table, warehouse
from lakeprep.jobs.event_jobs import EVENT_COLUMNS
from lakeprep.sinks.versions import restore_version, write_version
from lakeprep.sources.tables import scan_path as read_folder

EVENTS = "topic_events"
SPLIT_AT = "2026-04-01 00:00:00+00:00"
CHANNEL_ADDED_AT = "2026-03-01 00:00:00+00:00"
SEED_EVENTS = [(101, "orientation", "ready"), (102, "first_steps", "paused"), (103, "placement_test", "completed")]

ALL_EVENTS_SQL = "SELECT * FROM topic_events"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, EVENTS)


def _input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _before(ts: str):
    return F.col("arrived_at") < F.lit(ts).cast("timestamp")


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``events_copy`` with the feed at its location, twice; read back once."""
    wh = warehouse(spark, "write_overwrite")
    events = _events(spark, data_dir)
    for _ in range(2):
        wh.overwrite(events, "events_copy", flow="write_overwrite")
    return wh.table("events_copy")


WRITE_OVERWRITE_SQL = ALL_EVENTS_SQL


def write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a new table in two parts split at an arrival time."""
    wh = warehouse(spark, "write_append")
    events = _events(spark, data_dir)
    wh.append(events.filter(_before(SPLIT_AT)), "events_appended", flow="early")
    wh.append(events.filter(~_before(SPLIT_AT)), "events_appended", flow="late")
    return wh.table("events_appended")


WRITE_APPEND_SQL = ALL_EVENTS_SQL


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed partitioned by flow; columns are selected by name on the way back."""
    wh = warehouse(spark, "write_partitioned")
    wh.overwrite(_events(spark, data_dir), "events_by_flow", partition_by=("flow",))
    return wh.table("events_by_flow").select(*EVENT_COLUMNS)


WRITE_PARTITIONED_SQL = ALL_EVENTS_SQL


def write_format(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the feed in ``fmt`` ('parquet' or 'orc') and register it in that format."""
    if fmt not in ("parquet", "orc"):
        raise ValueError(f"unsupported table format {fmt!r}")
    wh = warehouse(spark, "write_format", fmt=fmt)
    wh.overwrite(_events(spark, data_dir), "events_in_format")
    return wh.table("events_in_format")


WRITE_FORMAT_SQL = ALL_EVENTS_SQL


def typed_event_columns(events: DataFrame) -> str:
    """Column declarations for ``event_id, topic, status`` typed as in the feed."""
    fields = [events.schema[c] for c in ("event_id", "topic", "status")]
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)


def create_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the empty table ``typed_events`` (twice, harmlessly) and read it."""
    wh = warehouse(spark, "create_typed_table")
    columns = typed_event_columns(_events(spark, data_dir))
    for _ in range(2):
        wh.create_table("typed_events", columns)
    return wh.table("typed_events")


CREATE_TYPED_TABLE_SQL = "SELECT event_id, topic, status FROM topic_events WHERE false"


def insert_values(spark: SparkSession, data_dir: str, rows: list[tuple] | None = None) -> DataFrame:
    """Insert literal rows, then the id, topic and status of every feed row, into ``typed_events``."""
    wh = warehouse(spark, "insert_values", schema="training_inserts")
    events = _events(spark, data_dir)
    wh.create_table("typed_events", typed_event_columns(events))
    wh.insert_values(rows if rows is not None else SEED_EVENTS, "typed_events", flow="seed")
    wh.insert(events.select("event_id", "topic", "status"), "typed_events", flow="feed")
    return wh.table("typed_events")


INSERT_VALUES_SQL = """
SELECT * FROM (VALUES (101, 'orientation', 'ready'), (102, 'first_steps', 'paused'), (103, 'placement_test', 'completed'))
  AS seed(event_id, topic, status)
UNION ALL SELECT event_id, topic, status FROM topic_events
"""


def drop_table(spark: SparkSession, data_dir: str, purge: bool = False) -> DataFrame:
    """Write ``events_copy``, drop it (keeping its files unless ``purge``), list the schema's tables."""
    wh = warehouse(spark, "drop_table")
    wh.overwrite(_events(spark, data_dir), "events_copy", flow="write_overwrite")
    wh.drop("events_copy", purge=purge)
    wh.drop("events_copy")
    return wh.tables(SCHEMA)


def create_schema(spark: SparkSession, data_dir: str, comment: str = "Training data of the learner feed") -> DataFrame:
    """Create namespace ``training`` with a comment if missing and store the feed in it."""
    wh = warehouse(spark, "create_schema")
    wh.create_schema(SCHEMA, comment=comment)
    wh.overwrite(_events(spark, data_dir), f"{SCHEMA}.topic_events")
    return wh.namespaces()


LISTED_TABLES = ("topic_events", "event_json_lines", "pdf_files", "raw_chunks")


def list_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four input tables in ``training`` (over their files, nothing copied) and list the catalog."""
    wh = warehouse(spark, "list_catalog")
    for name in LISTED_TABLES:
        wh.register(name, location=_input_path(data_dir, name), partitioned=False)
    return wh.list_catalog()


def write_qualified(
    spark: SparkSession,
    data_dir: str,
    name: str = "2026_events",
    catalog: str = "spark_catalog",
    schema: str = SCHEMA,
) -> DataFrame:
    """Write ``event_id, status`` under a one-part name, completed from the defaults, and read it back.

    The same table reads alike by ``t``, ``s.t`` and ``c.s.t``; its files lie
    under ``<root>/<catalog>/<schema>/<table>``.
    """
    wh = warehouse(spark, "write_qualified")
    wh.catalog, wh.schema = catalog, schema
    n = wh.overwrite(_events(spark, data_dir).select("event_id", "status"), name)
    return wh.table(n)


WRITE_QUALIFIED_SQL = "SELECT event_id, status FROM topic_events"


def append_evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write early rows without ``channel``, then append later rows that bring it."""
    wh = warehouse(spark, "append_evolve_schema")
    events = _events(spark, data_dir)
    early = events.filter(_before(CHANNEL_ADDED_AT)).drop("channel")
    late = events.filter(~_before(CHANNEL_ADDED_AT))
    wh.append(early, "evolving_events", flow="before_channel")
    wh.append(late, "evolving_events", flow="with_channel")
    return wh.table("evolving_events").select(*EVENT_COLUMNS)


APPEND_EVOLVE_SCHEMA_SQL = """
SELECT event_id, learner_id, topic, status, event_time, arrived_at, flow,
       CASE WHEN arrived_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN NULL ELSE channel END AS channel,
       progress_pct, note
FROM topic_events
"""


def describe_table(spark: SparkSession, data_dir: str, name: str = "pdf_files") -> DataFrame:
    """Column names and lower-case type names of a registered table, in column order."""
    wh = warehouse(spark, "describe_table")
    wh.register(name, location=_input_path(data_dir, name), partitioned=False)
    return wh.describe(name)


DESCRIBE_TABLE_SQL = """
SELECT * FROM (VALUES ('path', 'string'), ('modified_at', 'timestamp'), ('length', 'bigint'),
                      ('pages', 'array<string>')) AS t(col_name, data_type)
"""


def scan_path(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The feed's files read directly by folder and format, without the catalog."""
    return read_folder(spark, f"{data_dir.rstrip('/')}/{EVENTS}.parquet", fmt)


SCAN_PATH_SQL = ALL_EVENTS_SQL


def restore_overwritten_table(spark: SparkSession, data_dir: str, name: str = "restored_events") -> DataFrame:
    """The feed after a mistaken overwrite by one flow's rows was undone."""
    events, early = _events(spark, data_dir), F.col("arrived_at") < F.lit(SPLIT_AT).cast("timestamp")
    wh = warehouse(spark, "restore_overwritten_table")
    write_version(wh, events.filter(early), name, "overwrite")
    good = write_version(wh, events.filter(~early), name)
    write_version(wh, events.filter("flow = 'bulk_import'"), name, "overwrite")
    restore_version(wh, name, good)
    return wh.table(name).select(*EVENT_COLUMNS)


RESTORE_OVERWRITTEN_TABLE_SQL = ALL_EVENTS_SQL
