"""Jobs that combine feeds or keep a learner table up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.dates import utc_date
from lakeprep.functions.text import search_text, strip_whitespace
from lakeprep.jobs.common import sql_lower, sql_whitespace_chars, table, warehouse
from lakeprep.operators.history import changes
from lakeprep.operators.median import exact_median
from lakeprep.sinks.changes import compact_files, data_files, erase_rows, merge_latest, within
from lakeprep.sinks.warehouse import Warehouse
from lakeprep.sources.json_lines import json_object, parse_json_lines

EVENTS, LINES = "topic_events", "event_json_lines"
PROGRESS_TABLE = "learner_progress"
_HOUR = 3_600_000_000


def cleaned(c: str) -> Column:
    """A topic or status without surrounding white space, in lower case."""
    return search_text(strip_whitespace(c))


def _sql_cleaned(c: str) -> str:
    return sql_lower(f"trim({c}, {sql_whitespace_chars()})")


def update_learner_progress(wh: Warehouse, delivered: DataFrame, name: str = PROGRESS_TABLE) -> None:
    """Merge delivered events into the table of each learner's latest event per topic.

    Replays, repeated deliveries and older events that arrive late change
    nothing. The latest event has the greatest event time, then arrival, id,
    status and progress.
    """
    events = delivered.select("learner_id", cleaned("topic").alias("topic"), "event_time", "arrived_at", "event_id", cleaned("status").alias("status"), "progress_pct")
    merge_latest(wh, events, name, ("learner_id", "topic"), ("event_time", "arrived_at", "event_id", "status", "progress_pct"))


def upsert_learner_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status per learner and topic, kept up to date from monthly deliveries."""
    events = table(spark, data_dir, EVENTS)
    wh = warehouse(spark, "learner_progress")
    month = F.date_trunc("month", utc_date("arrived_at"))
    for row in events.select(month.alias("month")).distinct().orderBy("month").collect():
        update_learner_progress(wh, events.filter(month == F.lit(row["month"])))
    return wh.table(PROGRESS_TABLE).select("learner_id", "topic", "status", "progress_pct", "event_time")


UPSERT_LEARNER_PROGRESS_SQL = f"""
WITH e AS (
  SELECT learner_id, {_sql_cleaned('topic')} AS topic, {_sql_cleaned('status')} AS status, progress_pct, event_time, arrived_at, event_id
  FROM topic_events
)
SELECT learner_id, topic, status, progress_pct, event_time FROM e
QUALIFY row_number() OVER (PARTITION BY learner_id, topic ORDER BY event_time DESC, arrived_at DESC, event_id DESC,
                           status DESC NULLS LAST, progress_pct DESC NULLS LAST) = 1
"""


def erase_learner(spark: SparkSession, data_dir: str, learner: str = "u-00000042") -> DataFrame:
    """Erase one learner from the stored feed and the stored JSON lines; counts per table.

    The feed is partitioned by a hash of the learner, so one partition is
    rewritten. A line goes if it names the learner anywhere in its text, or as
    its user however the JSON spells it.
    """
    wh = warehouse(spark, "erase_learner")
    by = lambda column: F.pmod(F.xxhash64(column), F.lit(32)).cast("int")
    user = F.try_variant_get(json_object("line"), "$.user.id", "string")
    tables = {
        "erasable_topic_events": (table(spark, data_dir, EVENTS).withColumn("part", by("learner_id")), F.col("learner_id") == learner),
        "erasable_json_lines": (table(spark, data_dir, LINES).withColumn("part", by("file_name")), F.contains("line", F.lit(learner)) | F.coalesce(user == learner, F.lit(False))),
    }
    counts = []
    for name, (rows, matches) in tables.items():
        wh.overwrite(rows, name, partition_by=("part",))
        before = wh.table(name).count()
        removed = erase_rows(wh, name, matches)
        counts.append((name, before, removed, wh.table(name).count()))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def compact_table_files(spark: SparkSession, data_dir: str, name: str = "compacted_topic_events") -> DataFrame:
    """Append the feed flow by flow to a table partitioned by date, then merge its small files."""
    events = table(spark, data_dir, EVENTS).withColumn("event_date", utc_date("event_time"))
    wh = warehouse(spark, "compact_table_files")
    for row in events.select("flow").distinct().orderBy("flow").collect():
        wh.append(events.filter(F.col("flow").eqNullSafe(F.lit(row["flow"]))), name, partition_by=("event_date",), flow=row["flow"])
    before = wh.overwrite(data_files(wh, name), "files_before_compaction")
    compact_files(wh, name)
    after = data_files(wh, name).select("event_date", F.col("files").alias("files_after"))
    rows = wh.table(name).groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))
    return rows.join(wh.table(before).select("event_date", F.col("files").alias("files_before")), "event_date").join(after, "event_date").select("event_date", "row_count", "files_before", "files_after")


def topic_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: learners, those who started, those who completed it afterwards, and the median time between.

    Each learner's start and completion are aggregated first, so replays change
    nothing and a popular topic is spread over all tasks.
    """
    events = table(spark, data_dir, EVENTS).select("learner_id", cleaned("topic").alias("topic"), cleaned("status").alias("status"), "event_time")
    started = F.when(F.col("status") == "started", F.col("event_time"))
    pairs = events.groupBy("learner_id", "topic").agg(F.min(started).alias("start"))
    done = events.filter("status = 'completed'").select(F.col("learner_id").alias("who"), F.col("topic").alias("what"), F.col("event_time").alias("at")).distinct()
    after = (F.col("learner_id") == F.col("who")) & F.col("topic").eqNullSafe(F.col("what")) & (F.col("at") >= F.col("start"))
    times = pairs.join(done, after, "left").groupBy("learner_id", "topic", "start").agg(F.min("at").alias("end"))
    times = times.withColumn("taken", F.unix_micros("end") - F.unix_micros("start"))
    counts = times.groupBy("topic").agg(F.count("learner_id").alias("learners"), F.count("start").alias("started_learners"), F.count("end").alias("completed_learners"))
    medians = exact_median(times, "topic", "taken", _HOUR).select(F.col("topic").alias("of"), (F.col("median") / 1_000_000).alias("median_seconds"))
    return counts.join(medians, F.col("topic").eqNullSafe(F.col("of")), "left").drop("of")


TOPIC_COMPLETION_TIMES_SQL = f"""
WITH e AS (
  SELECT learner_id, {_sql_cleaned('topic')} AS topic, {_sql_cleaned('status')} AS status, event_time FROM topic_events
), s AS (
  SELECT learner_id, topic, min(event_time) FILTER (WHERE status = 'started') AS start FROM e GROUP BY ALL
), c AS (
  SELECT s.learner_id, s.topic, s.start, min(e.event_time) AS done
  FROM s LEFT JOIN e ON e.learner_id = s.learner_id AND e.topic IS NOT DISTINCT FROM s.topic
                    AND e.status = 'completed' AND e.event_time >= s.start
  GROUP BY ALL
)
SELECT topic, count(*) AS learners, count(start) AS started_learners, count(done) AS completed_learners,
       median(epoch_us(done) - epoch_us(start)) / 1e6 AS median_seconds
FROM c GROUP BY topic
"""


def department_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: its people, those active in the learner feed, and the topics they completed.

    Both feeds are reduced to one row per person before they meet, so neither a
    shared account nor a large department is a hot join key.
    """
    records = parse_json_lines(table(spark, data_dir, LINES), "user STRUCT<department: STRING, id: STRING>, ts STRING")
    told = F.when(F.col("user.department").isNotNull(), F.struct("ts", "user.department"))
    people = records.filter("user.id IS NOT NULL").groupBy(F.col("user.id").alias("learner_id")).agg(F.max(told).alias("last"))
    people = people.select("learner_id", F.col("last.department").alias("department"))
    events = table(spark, data_dir, EVENTS).filter("learner_id IS NOT NULL")
    topic = F.when(cleaned("status") == "completed", F.struct(cleaned("topic").alias("topic")))
    completed = events.select("learner_id", topic.alias("topic")).distinct().groupBy("learner_id").agg(F.count("topic").alias("topics"))
    joined = people.join(completed, "learner_id", "full")
    return joined.groupBy("department").agg(
        F.count(F.lit(1)).alias("learners"), F.count("topics").alias("active_learners"), F.coalesce(F.sum("topics"), F.lit(0)).alias("completed_topics"),
    )


DEPARTMENT_LEARNING_SQL = f"""
WITH l AS (
  SELECT json_extract_string(j, '$.user.id') AS id, json_extract_string(j, '$.user.department') AS department,
         json_extract_string(j, '$.ts') AS ts
  FROM (SELECT CASE WHEN json_valid(line) THEN line::JSON END AS j FROM event_json_lines)
), named AS (
  SELECT id, department FROM l WHERE id IS NOT NULL AND department IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, department DESC) = 1
), people AS (
  SELECT id FROM l WHERE id IS NOT NULL UNION SELECT learner_id FROM topic_events WHERE learner_id IS NOT NULL
), done AS (
  SELECT DISTINCT learner_id, {_sql_cleaned('topic')} AS topic FROM topic_events WHERE {_sql_cleaned('status')} = 'completed'
), per AS (
  SELECT p.id, n.department, p.id IN (SELECT learner_id FROM topic_events) AS active,
         (SELECT count(*) FROM done d WHERE d.learner_id = p.id) AS topics
  FROM people p LEFT JOIN named n USING (id)
)
SELECT department, count(*) AS learners, count(*) FILTER (WHERE active) AS active_learners, sum(topics)::BIGINT AS completed_topics
FROM per GROUP BY department
"""


def next_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which topic learners start next after each topic: how many do, and their share of all who started it.

    Events are reduced to one start per learner and topic first, so a very
    active learner is no longer than the list of topics.
    """
    events = table(spark, data_dir, EVENTS).select("learner_id", cleaned("topic").alias("topic"), cleaned("status").alias("status"), "event_time")
    starts = events.filter("topic <> '' AND status = 'started'").groupBy("learner_id", "topic").agg(F.min("event_time").alias("start"))
    following = F.lead("topic").over(Window.partitionBy("learner_id").orderBy("start", "topic"))
    pairs = starts.withColumn("next_topic", following).groupBy("topic", "next_topic").agg(F.count(F.lit(1)).alias("learners"))
    share = F.col("learners") / F.sum("learners").over(Window.partitionBy("topic"))
    return pairs.withColumn("share", share).filter("next_topic IS NOT NULL")


NEXT_TOPICS_SQL = f"""
WITH s AS (
  SELECT learner_id, {_sql_cleaned('topic')} AS topic, min(event_time) AS start FROM topic_events
  WHERE {_sql_cleaned('status')} = 'started' AND {_sql_cleaned('topic')} <> '' GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY learner_id ORDER BY start, topic) AS place FROM s
)
SELECT a.topic, b.topic AS next_topic, count(*) AS learners, count(*) / (SELECT count(*) FROM s WHERE s.topic = a.topic) AS share
FROM placed a JOIN placed b ON a.learner_id = b.learner_id AND b.place = a.place + 1
GROUP BY a.topic, b.topic
"""

_UTC_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"


def department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay of a learner in a department, and the events completed during it.

    Usage events tell the department at a time; a stay lasts until another one
    is told. Completions meet the stays month by month, so a learner with many
    of both does not compare all with all.
    """
    records = parse_json_lines(table(spark, data_dir, LINES), "ts STRING, user STRUCT<department: STRING, id: STRING>")
    at = F.when(F.col("ts").rlike(_UTC_TIME), F.try_to_timestamp("ts"))
    told = records.select(F.col("user.id").alias("learner_id"), F.col("user.department").alias("department"), at.alias("valid_from")).dropna()
    told = told.groupBy("learner_id", "valid_from").agg(F.max("department").alias("department"))
    end = F.lead("valid_from").over(Window.partitionBy("learner_id").orderBy("valid_from"))
    stays = changes(told, "learner_id", "valid_from", "department").withColumn("valid_to", end)

    events = table(spark, data_dir, EVENTS)
    latest = events.agg(F.max("event_time")).first()[0]
    month = lambda time: F.trunc(time, "month")
    until = F.greatest("valid_from", F.coalesce("valid_to", F.lit(latest).cast("timestamp")))
    pieces = stays.withColumn("month", F.explode(F.sequence(month("valid_from"), month(until), F.expr("INTERVAL 1 MONTH"))))
    done = events.filter(cleaned("status") == "completed").select(F.col("learner_id").alias("who"), "event_id", "event_time").distinct().withColumn("of_month", month("event_time"))
    during = (F.col("learner_id") == F.col("who")) & (F.col("month") == F.col("of_month")) & (F.col("event_time") >= F.col("valid_from")) & F.coalesce(F.col("event_time") < F.col("valid_to"), F.lit(True))
    return pieces.join(done, during, "left").groupBy("learner_id", "department", "valid_from", "valid_to").agg(F.count_distinct("event_id").alias("completed_events"))


DEPARTMENT_HISTORY_SQL = f"""
WITH l AS (
  SELECT json_extract_string(j, '$.user.id') AS id, json_extract_string(j, '$.user.department') AS department,
         json_extract_string(j, '$.ts') AS ts
  FROM (SELECT CASE WHEN json_valid(line) THEN line::JSON END AS j FROM event_json_lines)
), told AS (
  SELECT id, TRY_CAST(ts AS TIMESTAMPTZ) AS seen_at, max(department) AS department FROM l
  WHERE id IS NOT NULL AND department IS NOT NULL AND TRY_CAST(ts AS TIMESTAMPTZ) IS NOT NULL
    AND regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z')
  GROUP BY ALL
), begun AS (
  SELECT * FROM told QUALIFY department IS DISTINCT FROM lag(department) OVER (PARTITION BY id ORDER BY seen_at)
), stays AS (
  SELECT *, lead(seen_at) OVER (PARTITION BY id ORDER BY seen_at) AS until FROM begun
)
SELECT s.id AS learner_id, s.department, s.seen_at AS valid_from, s.until AS valid_to, count(DISTINCT e.event_id) AS completed_events
FROM stays s LEFT JOIN topic_events e ON e.learner_id = s.id AND {_sql_cleaned('e.status')} = 'completed'
  AND e.event_time >= s.seen_at AND (s.until IS NULL OR e.event_time < s.until)
GROUP BY ALL
"""


def refresh_daily_activity(wh: Warehouse, delivered: DataFrame, name: str = "daily_activity") -> None:
    """Bring the table of daily activity up to date with newly delivered events, however late they are.

    Each delivery is kept as its distinct learners and topics per date, in a
    table of its own. Only the dates that it touches are counted again, over all
    deliveries so far; other dates keep their files. Repeating a delivery
    changes nothing.
    """
    done = F.coalesce(cleaned("status") == "completed", F.lit(False))
    pairs = delivered.groupBy("learner_id", cleaned("topic").alias("topic"), utc_date("event_time").alias("event_date")).agg(
        F.max(done).alias("completed"), F.max(F.trunc(utc_date("arrived_at"), "month")).alias("delivered_in"))
    wh.create_table(name, "active_learners BIGINT, completed_topics BIGINT, refreshed_by DATE, event_date DATE", partition_by=("event_date",))
    touched = [tuple(r) for r in delivered.select(utc_date("event_time")).distinct().collect()]
    if not touched:
        return
    pairs_table = wh.append(pairs, f"{wh.name(name).table}_pairs", partition_by=("event_date",))
    days = wh.table(pairs_table).filter(within(["event_date"], touched)).groupBy("event_date").agg(
        F.count_distinct("learner_id").alias("active_learners"),
        F.count_distinct(F.when(F.col("completed"), F.struct("learner_id", "topic"))).alias("completed_topics"),
        F.max("delivered_in").alias("refreshed_by"),
    )
    wh.replace_partitions(days, name, touched, operation="refresh")


def daily_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active learners and completed topics per day, kept right from monthly deliveries with late events."""
    events = table(spark, data_dir, EVENTS)
    wh = warehouse(spark, "daily_activity")
    month = F.trunc(utc_date("arrived_at"), "month")
    for row in events.select(month.alias("month")).distinct().orderBy("month").collect():
        refresh_daily_activity(wh, events.filter(month == F.lit(row["month"])))
    return wh.table("daily_activity").select("event_date", "active_learners", "completed_topics", "refreshed_by")


DAILY_ACTIVITY_REFRESH_SQL = f"""
WITH e AS (
  SELECT learner_id, {_sql_cleaned('topic')} AS topic, {_sql_cleaned('status')} AS status,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date,
         CAST(date_trunc('month', timezone('UTC', arrived_at)) AS DATE) AS month
  FROM topic_events
)
SELECT event_date, count(DISTINCT learner_id) AS active_learners,
       count(DISTINCT {{'l': learner_id, 't': topic}}) FILTER (WHERE status = 'completed') AS completed_topics, max(month) AS refreshed_by
FROM e GROUP BY event_date
"""
