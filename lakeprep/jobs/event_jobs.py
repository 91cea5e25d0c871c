"""Jobs over the learner event feed (``topic_events``): declared datasets and reports.

The feed is skewed (one shared test account holds about a tenth of the rows);
every count here is a partial-then-final hash aggregate, so a hot key is
pre-counted inside each task and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.dates import utc_date
from lakeprep.jobs.common import table, warehouse
from lakeprep.operators import quality
from lakeprep.operators.dedup import latest_per_key
from lakeprep.plans.datasets import DatasetJob, materialize
from lakeprep.plans.datasets import temporary_view as name_view
from lakeprep.sinks.warehouse import Warehouse, quote_literal

EVENTS = "topic_events"
FLOWS = ("web_app", "mobile_app", "lms_sync", "bulk_import")
EVENT_COLUMNS = (
    "event_id", "learner_id", "topic", "status", "event_time",
    "arrived_at", "flow", "channel", "progress_pct", "note",
)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, EVENTS)


def status_count_job(wh: Warehouse, events: DataFrame) -> DatasetJob:
    """Two declared datasets: a full copy of the feed's id, topic and status, then counts per status."""
    job = DatasetJob(wh)
    job.materialized_view("topic_events_view", lambda: events.select("event_id", "topic", "status"))
    job.materialized_view(
        "topic_status_counts",
        lambda: wh.table("topic_events_view")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("status").asc_nulls_first()),
    )
    return job


def topic_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feed view, then count its rows per status into a second table.

    Both datasets are replaced on every run, so running the job again gives
    identical tables.
    """
    wh = warehouse(spark, "topic_status_counts")
    status_count_job(wh, _events(spark, data_dir)).run()
    return wh.table("topic_status_counts").orderBy(F.col("status").asc_nulls_first())


TOPIC_STATUS_COUNTS_SQL = """
SELECT status, count(*) AS row_count FROM topic_events GROUP BY status ORDER BY status NULLS FIRST
"""


def completed_events_query(events: DataFrame) -> DataFrame:
    return events.filter(F.col("status") == "completed").select("event_id", "learner_id", "topic", "event_time")


def materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``completed_events`` always equals its query: recomputed and replaced on each of two runs."""
    wh = warehouse(spark, "materialized_view")
    events = _events(spark, data_dir)
    for _ in range(2):
        materialize(wh, completed_events_query(events), "completed_events")
    return wh.table("completed_events")


MATERIALIZED_VIEW_SQL = """
SELECT event_id, learner_id, topic, event_time FROM topic_events WHERE status = 'completed'
"""


def learner_event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("learner_id").agg(F.count(F.lit(1)).alias("event_count"))


def batch_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table fed by its own batch query is overwritten on each run: events per learner."""
    wh = warehouse(spark, "batch_table_overwrite")
    events = _events(spark, data_dir)
    for _ in range(2):
        job = DatasetJob(wh)
        job.table("learner_event_counts", lambda: learner_event_counts(events))
        job.run()
    return wh.table("learner_event_counts")


BATCH_TABLE_OVERWRITE_SQL = """
SELECT learner_id, count(*) AS event_count FROM topic_events GROUP BY learner_id
"""


def batch_append_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four batch flows, one per delivering flow, append to ``all_topic_events``; the job runs twice."""
    wh = warehouse(spark, "batch_append_flows")
    events = _events(spark, data_dir)
    for _ in range(2):
        job = DatasetJob(wh)
        job.table("all_topic_events")
        for flow in FLOWS:
            job.append_flow("all_topic_events", flow, lambda f=flow: events.filter(F.col("flow") == f))
        job.run()
    return wh.table("all_topic_events").select(*EVENT_COLUMNS)


BATCH_APPEND_FLOWS_SQL = """
SELECT t.* FROM topic_events t, (VALUES (1), (2)) AS runs(r)
WHERE t.flow IN ('web_app', 'mobile_app', 'lms_sync', 'bulk_import')
"""


def temporary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporary view ``recent_status``: id and status of events from 2026-06-01 UTC on."""
    events = _events(spark, data_dir)
    recent = events.filter(F.col("event_time") >= F.lit("2026-06-01 00:00:00+00:00").cast("timestamp"))
    name_view(recent.select("event_id", "status"), "recent_status")
    return spark.table("recent_status")


TEMPORARY_VIEW_SQL = """
SELECT event_id, status FROM topic_events WHERE event_time >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""


def topic_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("topic").agg(F.count(F.lit(1)).alias("row_count"))


def flow_with_conf(spark: SparkSession, data_dir: str, conf: dict[str, str] | None = None) -> DataFrame:
    """Count rows per topic into ``topic_counts`` under the flow's own settings, then restore them."""
    conf = conf or {"spark.sql.shuffle.partitions": "7"}
    wh = warehouse(spark, "flow_with_conf")
    events = _events(spark, data_dir)
    job = DatasetJob(wh)
    job.materialized_view("topic_counts", lambda: topic_counts(events), conf=conf)
    job.run()
    return wh.table("topic_counts")


FLOW_WITH_CONF_SQL = "SELECT topic, count(*) AS row_count FROM topic_events GROUP BY topic"


def write_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``audited_events`` three times and return its write history."""
    wh = warehouse(spark, "write_audit_history")
    events = _events(spark, data_dir)
    wh.overwrite(events.filter(F.col("flow") == "web_app"), "audited_events", flow="web_app")
    wh.append(events.filter(F.col("flow") == "mobile_app"), "audited_events", flow="mobile_app")
    wh.overwrite(events, "audited_events", flow="all_flows")
    return wh.history("audited_events")


def learner_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per learner and topic."""
    return _events(spark, data_dir).groupBy("learner_id", "topic").agg(F.count(F.lit(1)).alias("row_count"))


LEARNER_TOPIC_COUNTS_SQL = """
SELECT learner_id, topic, count(*) AS row_count FROM topic_events GROUP BY learner_id, topic
"""


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC day of event time and status."""
    events = _events(spark, data_dir)
    day = utc_date("event_time").alias("event_date")
    return events.groupBy(day, "status").agg(F.count(F.lit(1)).alias("row_count"))


DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, status, count(*) AS row_count
FROM topic_events GROUP BY 1, 2
"""


def topic_events_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULL counts per column of the event feed."""
    events = _events(spark, data_dir)
    return quality.null_profile(events, list(events.columns), with_row_count=True)


TOPIC_EVENTS_NULL_PROFILE_SQL = "SELECT count(*) AS row_count, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing_{c}" for c in EVENT_COLUMNS
) + " FROM topic_events"


def duplicate_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, with the number of distinct whole rows among them."""
    return quality.duplicate_rows_per_key(_events(spark, data_dir), "event_id")


DUPLICATE_TOPIC_EVENTS_SQL = """
WITH whole AS (
  SELECT event_id, count(*) AS n FROM topic_events
  GROUP BY event_id, learner_id, topic, status, event_time, arrived_at, flow, channel, progress_pct, note
)
SELECT event_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM whole GROUP BY event_id HAVING sum(n) > 1
"""


def events_for_topic(spark: SparkSession, data_dir: str, topic: str = "streaming_basics") -> DataFrame:
    """Events of one topic, by column equality (the SQL predicate form keeps the same rows)."""
    return _events(spark, data_dir).filter(F.col("topic") == topic)


def events_for_topic_sql(spark: SparkSession, data_dir: str, topic: str = "streaming_basics") -> DataFrame:
    """The same selection written as a SQL predicate string with an escaped literal."""
    return _events(spark, data_dir).where(f"topic = {quote_literal(topic)}")


EVENTS_FOR_TOPIC_SQL = "SELECT * FROM topic_events WHERE topic = 'streaming_basics'"


def topic_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's topic with an upper-cased copy."""
    events = _events(spark, data_dir)
    return events.select("event_id", "topic", F.upper("topic").alias("topic_upper"))


TOPIC_COUNTS_BY_STATUS_TEXT = """
SELECT topic, count(*) AS row_count FROM {events} WHERE status = :status GROUP BY topic
"""


def sql_query(spark: SparkSession, data_dir: str, status: str = "completed") -> DataFrame:
    """Topics counted among events of one status, via SQL text with a named parameter."""
    events = _events(spark, data_dir)
    return spark.sql(TOPIC_COUNTS_BY_STATUS_TEXT, args={"status": status}, events=events)


def sql_query_dataframe(spark: SparkSession, data_dir: str, status: str = "completed") -> DataFrame:
    """The same question as a DataFrame query."""
    events = _events(spark, data_dir)
    return topic_counts(events.filter(F.col("status") == status))


SQL_QUERY_SQL = """
SELECT topic, count(*) AS row_count FROM topic_events WHERE status = 'completed' GROUP BY topic
"""


def status_counts_per_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per delivering flow and status, over the four flows fanned into one table."""
    events = _events(spark, data_dir).filter(F.col("flow").isin(*FLOWS))
    return events.groupBy("flow", "status").agg(F.count(F.lit(1)).alias("row_count"))


STATUS_COUNTS_PER_FLOW_SQL = """
SELECT flow, status, count(*) AS row_count FROM topic_events
WHERE flow IN ('web_app', 'mobile_app', 'lms_sync', 'bulk_import') GROUP BY flow, status
"""



def deduplicated_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without replays: per event id, the copy that arrived last."""
    return latest_per_key(_events(spark, data_dir), ["event_id"], "arrived_at")


DEDUPLICATED_TOPIC_EVENTS_SQL = """
SELECT event_id, learner_id, topic, status, event_time, arrived_at, flow, channel, progress_pct, note
FROM topic_events
QUALIFY row_number() OVER (
  PARTITION BY event_id
  ORDER BY arrived_at DESC NULLS LAST, learner_id DESC NULLS LAST, topic DESC NULLS LAST,
           status DESC NULLS LAST, event_time DESC NULLS LAST, flow DESC NULLS LAST,
           channel DESC NULLS LAST, progress_pct DESC NULLS LAST, note DESC NULLS LAST) = 1
"""

# Upper bounds (seconds) of the lateness classes: an hour, a day, a week.
LATENESS_BOUNDS = (3600, 86400, 604800)


def arrival_lateness_per_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivering flow: events by how long after their event time they arrived.

    Counts within an hour, a day, a week and later, plus the greatest delay in
    seconds; the figures behind a stream's watermark delay.
    """
    events = _events(spark, data_dir)
    delay = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    hour, day, week = (b * 1_000_000 for b in LATENESS_BOUNDS)
    return events.groupBy("flow").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(delay <= hour).alias("within_hour"),
        F.count_if((delay > hour) & (delay <= day)).alias("within_day"),
        F.count_if((delay > day) & (delay <= week)).alias("within_week"),
        F.count_if(delay > week).alias("later"),
        (F.max(delay) / 1_000_000).cast("double").alias("max_delay_seconds"),
    )


ARRIVAL_LATENESS_PER_FLOW_SQL = """
WITH d AS (SELECT flow, epoch_us(arrived_at) - epoch_us(event_time) AS delay FROM topic_events)
SELECT flow, count(*) AS event_count,
       count(*) FILTER (WHERE delay <= 3600000000) AS within_hour,
       count(*) FILTER (WHERE delay > 3600000000 AND delay <= 86400000000) AS within_day,
       count(*) FILTER (WHERE delay > 86400000000 AND delay <= 604800000000) AS within_week,
       count(*) FILTER (WHERE delay > 604800000000) AS later,
       CAST(max(delay) AS DOUBLE) / 1000000 AS max_delay_seconds
FROM d GROUP BY flow
"""
