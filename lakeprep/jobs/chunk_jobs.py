"""Jobs over landed text chunks (``raw_chunks``): clean, key, search, report, validate.

Each job takes a session and the folder of input tables and returns a
DataFrame. Jobs that publish a table write it to a fresh warehouse folder,
register the name and return the table read back by name. Reference SQL (DuckDB,
over the input tables as views) sits beside each job whose result it states.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions import catalog as fn_catalog
from lakeprep.functions import text as fn
from lakeprep.jobs.common import SQL_WORD_CLASS, sql_lower, sql_whitespace_chars, table, warehouse
from lakeprep.operators import chunks as ops
from lakeprep.operators import quality
from lakeprep.operators.dedup import latest_per_key
from lakeprep.operators.search import ranked_search
from lakeprep.plans.datasets import materialize
from lakeprep.sinks.warehouse import Warehouse

RAW = "raw_chunks"
CLEAN_TABLE = "cleaned_pdf_chunks"
RAG_TABLE = "rag_ready_chunks"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, RAW)


def chunk_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed chunk's key and first 120 characters, in key order."""
    return ops.chunk_preview(_raw(spark, data_dir))


CHUNK_PREVIEW_SQL = """
SELECT source, chunk_id, substring(text, 1, 120) AS preview
FROM raw_chunks ORDER BY source NULLS FIRST, chunk_id NULLS FIRST
"""


def chunk_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, lower-cased search text and a flag for the keyword ``spark`` per chunk."""
    return ops.chunk_metadata(_raw(spark, data_dir), "spark")


CHUNK_METADATA_SQL = f"""
SELECT source, chunk_id, text, CAST(length(text) AS INTEGER) AS text_length,
       {sql_lower('text')} AS search_text, contains(lower(text), 'spark') AS contains_spark
FROM raw_chunks
"""


def publish_clean_chunks(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Clean landed chunks, stamp them with the job's start time and publish them."""
    cleaned = ops.clean_chunks(raw, loaded_at=F.current_timestamp())
    materialize(wh, cleaned, CLEAN_TABLE, flow="clean_chunks")
    return wh.table(CLEAN_TABLE)


def clean_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop NULL and empty texts, add length, search text and load time; publish ``cleaned_pdf_chunks``."""
    wh = warehouse(spark, "clean_chunks")
    return publish_clean_chunks(wh, _raw(spark, data_dir))


def rag_ready_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of 20 or more characters with key, length and search text; publish ``rag_ready_chunks``."""
    wh = warehouse(spark, "rag_ready_chunks")
    materialize(wh, ops.rag_ready_chunks(_raw(spark, data_dir)), RAG_TABLE, flow="rag_ready_chunks")
    return wh.table(RAG_TABLE)


RAG_READY_CHUNKS_SQL = f"""
SELECT concat_ws(':', source, CAST(chunk_id AS VARCHAR)) AS chunk_key, source, chunk_id, text,
       CAST(length(text) AS INTEGER) AS text_length, {sql_lower('text')} AS search_text
FROM raw_chunks WHERE length(text) >= 20
"""


def keyword_search(spark: SparkSession, data_dir: str, keyword: str = "spark") -> DataFrame:
    """Retrieval-ready chunks whose text contains ``keyword``, ignoring case, with a preview."""
    return ops.keyword_search(ops.rag_ready_chunks(_raw(spark, data_dir)), keyword)


KEYWORD_SEARCH_SQL = """
SELECT concat_ws(':', source, CAST(chunk_id AS VARCHAR)) AS chunk_key, source, chunk_id,
       substring(text, 1, 160) AS preview
FROM raw_chunks WHERE length(text) >= 20 AND contains(lower(text), 'spark')
"""


def keyword_hits_per_source(spark: SparkSession, data_dir: str, keyword: str = "spark") -> DataFrame:
    """Documents with retrieval-ready chunks that mention ``keyword``, and how many each."""
    return ops.keyword_hits_per_source(keyword_search(spark, data_dir, keyword))


KEYWORD_HITS_PER_SOURCE_SQL = """
SELECT source, count(*) AS hit_count
FROM raw_chunks WHERE length(text) >= 20 AND contains(lower(text), 'spark')
GROUP BY source
"""


def chunks_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed chunks per document source, in source order."""
    return ops.chunks_per_source(_raw(spark, data_dir))


CHUNKS_PER_SOURCE_SQL = """
SELECT source, count(*) AS chunk_count FROM raw_chunks GROUP BY source ORDER BY source NULLS FIRST
"""


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: chunks, chunks with text, characters, words, shortest and longest chunk."""
    return ops.source_summary(_raw(spark, data_dir))


SOURCE_SUMMARY_SQL = f"""
SELECT source, count(*) AS chunk_count, count(text) AS text_chunks,
       CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS total_chars,
       CAST(coalesce(sum(len(regexp_extract_all(text, '{SQL_WORD_CLASS}'))), 0) AS BIGINT) AS total_words,
       CAST(min(length(text)) AS INTEGER) AS min_length, CAST(max(length(text)) AS INTEGER) AS max_length
FROM raw_chunks GROUP BY source
"""


def longest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 longest landed chunks with their length and ``spark`` flag."""
    return ops.longest_chunks(_raw(spark, data_dir), 20, "spark")


LONGEST_CHUNKS_SQL = """
SELECT source, chunk_id, CAST(length(text) AS INTEGER) AS text_length,
       contains(lower(text), 'spark') AS contains_spark
FROM raw_chunks WHERE text IS NOT NULL
ORDER BY length(text) DESC, source NULLS FIRST, chunk_id NULLS FIRST, text NULLS FIRST
LIMIT 20
"""


def shortest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 shortest non-empty landed chunks."""
    return ops.shortest_chunks(_raw(spark, data_dir), 20)


SHORTEST_CHUNKS_SQL = """
SELECT source, chunk_id, text, CAST(length(text) AS INTEGER) AS text_length
FROM raw_chunks WHERE length(text) > 0
ORDER BY length(text), source NULLS FIRST, chunk_id NULLS FIRST, text NULLS FIRST
LIMIT 20
"""


def short_chunks(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Landed chunks that are missing, empty or shorter than ``n`` characters."""
    return ops.short_chunks(_raw(spark, data_dir), n)


SHORT_CHUNKS_SQL = """
SELECT source, chunk_id, text, CAST(coalesce(length(text), 0) AS INTEGER) AS text_length
FROM raw_chunks WHERE coalesce(length(text), 0) < 20
"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, cleaned and retrieval-ready chunk stages."""
    raw = _raw(spark, data_dir)
    return quality.stage_counts_one_pass(
        raw, [("raw", None), ("clean", ops.is_clean()), ("rag_ready", ops.is_rag_ready())]
    )


RECONCILE_COUNTS_SQL = """
SELECT 'raw' AS stage, count(*) AS row_count FROM raw_chunks
UNION ALL SELECT 'clean', count(*) FROM raw_chunks WHERE length(text) > 0
UNION ALL SELECT 'rag_ready', count(*) FROM raw_chunks WHERE length(text) >= 20
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the key and text columns of the cleaned chunks."""
    return quality.null_profile(ops.clean_chunks(_raw(spark, data_dir)), ["source", "chunk_id", "text"])


NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE source IS NULL) AS missing_source,
       count(*) FILTER (WHERE chunk_id IS NULL) AS missing_chunk_id,
       count(*) FILTER (WHERE text IS NULL) AS missing_text
FROM raw_chunks WHERE length(text) > 0
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, chunk_id)`` keys held by more than one cleaned chunk."""
    return quality.duplicate_keys(ops.clean_chunks(_raw(spark, data_dir)), ["source", "chunk_id"])


DUPLICATE_KEYS_SQL = """
SELECT source, chunk_id, count(*) AS row_count
FROM raw_chunks WHERE length(text) > 0
GROUP BY source, chunk_id HAVING count(*) > 1
"""


DUPLICATES_TABLE = "duplicate_chunk_keys"


class ChunkValidation(NamedTuple):
    summary: DataFrame
    duplicate_keys: DataFrame
    history: DataFrame


def validate_clean_chunks(wh: Warehouse, raw: DataFrame) -> ChunkValidation:
    """Clean and publish the chunks, then check counts, NULL keys and duplicate keys.

    The duplicate keys are published as ``duplicate_chunk_keys``.

    The summary is one row; its figures come from single-row aggregates used
    as scalar subqueries, so no join is needed to combine them.
    """
    cleaned = publish_clean_chunks(wh, raw)
    wh.overwrite(quality.duplicate_keys(cleaned, ["source", "chunk_id"]), DUPLICATES_TABLE, flow="validate_chunk_etl")
    dups = wh.table(DUPLICATES_TABLE)
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    dup_stats = dups.agg(
        F.struct(F.count(F.lit(1)).alias("k"), F.coalesce(F.sum("row_count"), F.lit(0)).alias("r")).alias("s")
    ).scalar()
    summary = cleaned.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("source").isNull()).alias("missing_source"),
        F.count_if(F.col("chunk_id").isNull()).alias("missing_chunk_id"),
        F.count_if(F.col("text").isNull()).alias("missing_text"),
    ).select(
        raw_rows.alias("raw_rows"),
        "clean_rows",
        "missing_source",
        "missing_chunk_id",
        "missing_text",
        dup_stats.getField("k").cast("bigint").alias("duplicate_keys"),
        dup_stats.getField("r").cast("bigint").alias("duplicate_rows"),
    )
    return ChunkValidation(summary, dups, wh.history(CLEAN_TABLE))


def validate_chunk_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation of the chunk cleaning job (duplicate listing and history are side outputs)."""
    wh = warehouse(spark, "validate_chunk_etl")
    return validate_clean_chunks(wh, _raw(spark, data_dir)).summary


VALIDATE_CHUNK_ETL_SQL = """
WITH clean AS (SELECT * FROM raw_chunks WHERE length(text) > 0),
dups AS (SELECT source, chunk_id, count(*) AS n FROM clean GROUP BY source, chunk_id HAVING count(*) > 1)
SELECT (SELECT count(*) FROM raw_chunks) AS raw_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM clean WHERE source IS NULL) AS missing_source,
       (SELECT count(*) FROM clean WHERE chunk_id IS NULL) AS missing_chunk_id,
       (SELECT count(*) FROM clean WHERE text IS NULL) AS missing_text,
       (SELECT count(*) FROM dups) AS duplicate_keys,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM dups) AS duplicate_rows
"""


def duplicate_chunk_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of 20 or more characters held by several chunks, within or across documents."""
    raw = _raw(spark, data_dir).filter(F.length("text") >= 20)
    return quality.duplicate_values(raw, "text", "source")


DUPLICATE_CHUNK_TEXTS_SQL = """
SELECT text, count(*) AS row_count, count(DISTINCT source) AS source_count
FROM raw_chunks WHERE length(text) >= 20 GROUP BY text HAVING count(*) > 1
"""


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space-separated words of every chunk text."""
    return ops.chunk_word_counts(_raw(spark, data_dir))


COUNT_WORDS_SQL = f"""
SELECT source, chunk_id, CAST(len(regexp_extract_all(text, '{SQL_WORD_CLASS}')) AS INTEGER) AS word_count
FROM raw_chunks
"""


def split_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every chunk text cut at runs of ASCII white space."""
    raw = _raw(spark, data_dir)
    return raw.select("source", "chunk_id", fn.split_word_count("text").alias("split_word_count"))


SPLIT_WORD_COUNT_SQL = r"""
SELECT source, chunk_id,
       CAST(len(regexp_split_to_array(text, '[ \t\n\x0b\x0c\r]+')) AS INTEGER) AS split_word_count
FROM raw_chunks
"""


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chunk text without leading and trailing white space."""
    raw = _raw(spark, data_dir)
    return raw.select("source", "chunk_id", fn.strip_whitespace("text").alias("stripped"))


STRIP_WHITESPACE_SQL = f"""
SELECT source, chunk_id, trim(text, {sql_whitespace_chars()}) AS stripped FROM raw_chunks
"""


def catalog_function_lifecycle(spark: SparkSession, data_dir: str, name: str = "training.count_words") -> DataFrame:
    """Register a word-count function, call it by name on every chunk, then drop it.

    The calls are written to table ``chunk_word_counts`` before the drop, so
    the returned rows never depend on the dropped function.
    """
    wh = warehouse(spark, "catalog_function_lifecycle")
    fn_catalog.register_count_words(spark, name)
    raw = _raw(spark, data_dir)
    calls = raw.select("source", "chunk_id", fn_catalog.call_function(name, text="text").alias("word_count"))
    materialize(wh, calls, "chunk_word_counts", flow="catalog_function_lifecycle")
    fn_catalog.drop_function(spark, name)
    return wh.table("chunk_word_counts")


CATALOG_FUNCTION_LIFECYCLE_SQL = COUNT_WORDS_SQL


def latest_chunk_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chunk per ``(source, chunk_id)`` key among non-empty texts: the version loaded last."""
    raw = _raw(spark, data_dir).filter(F.length("text") > 0)
    return latest_per_key(raw, ["source", "chunk_id"], "loaded_at")


LATEST_CHUNK_VERSIONS_SQL = """
SELECT source, chunk_id, text, loaded_at FROM raw_chunks WHERE length(text) > 0
QUALIFY row_number() OVER (
  PARTITION BY source, chunk_id ORDER BY loaded_at DESC NULLS LAST, text DESC NULLS LAST) = 1
"""


QUESTIONS = ("Which Spark table holds the schema?", "checkpoint of a failed stream")


def ranked_chunk_search(spark: SparkSession, data_dir: str, questions: tuple[str, ...] = QUESTIONS) -> DataFrame:
    """The ten chunks that match each question best, as input for a retrieval system."""
    return ranked_search(ops.rag_ready_chunks(_raw(spark, data_dir)), list(questions))


def sources_to_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with short, missing, repeated or contradictory chunks, and how many of each.

    Missing ids follow from the greatest id and the number of distinct ones, so
    one huge id costs nothing. Rows are counted per text, id and source in turn.
    """
    return ops.sources_to_inspect(_raw(spark, data_dir))


SOURCES_TO_INSPECT_SQL = """
WITH ids AS (
  SELECT source, chunk_id, count(*) AS n, count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS texts
  FROM raw_chunks GROUP BY source, chunk_id
), rows_ AS (
  SELECT source, count(*) AS chunk_count, count(*) FILTER (WHERE coalesce(length(text), 0) < 20) AS short_texts,
         count(*) FILTER (WHERE chunk_id IS NULL) AS null_ids
  FROM raw_chunks GROUP BY source
), gaps AS (
  SELECT source, greatest(coalesce(max(chunk_id) + 1, 0), 0) - count(*) FILTER (WHERE chunk_id >= 0) AS missing_ids,
         count(*) FILTER (WHERE chunk_id IS NOT NULL AND n > 1) AS repeated_ids,
         count(*) FILTER (WHERE chunk_id IS NOT NULL AND n > 1 AND texts > 1) AS conflicting_ids
  FROM ids GROUP BY source
)
SELECT r.*, missing_ids, repeated_ids, conflicting_ids FROM rows_ r JOIN gaps g ON r.source IS NOT DISTINCT FROM g.source
WHERE short_texts + null_ids + missing_ids + repeated_ids + conflicting_ids > 0
"""
