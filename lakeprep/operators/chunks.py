"""Jobs over chunk tables ``(source, chunk_id, text)``: cleaning, keys, search and reports.

All of them are narrow projections, filters and partially aggregated group-bys
that stay inside whole-stage code generation; the top-k reports use Spark's
``TakeOrderedAndProject`` (a per-task heap) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.text import (
    char_length,
    chunk_key,
    contains_keyword,
    count_words,
    prefix,
    search_text,
)
from lakeprep.operators.ordering import sort_splittable

KEY = ("source", "chunk_id")
RAG_MIN_CHARS = 20
PREVIEW_CHARS = 120
SEARCH_PREVIEW_CHARS = 160
DEFAULT_KEYWORD = "spark"
TOP_K = 20


def _key_order() -> list[Column]:
    return [F.col("source").asc_nulls_first(), F.col("chunk_id").asc_nulls_first()]


def chunk_preview(chunks: DataFrame, n: int = PREVIEW_CHARS) -> DataFrame:
    """``source, chunk_id, preview`` (first ``n`` characters) in key order."""
    return sort_splittable(chunks.select("source", "chunk_id", prefix("text", n).alias("preview")), *_key_order())


def chunk_metadata(chunks: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Adds ``text_length``, lower-cased ``search_text`` and ``contains_<keyword>``."""
    return (
        chunks.select("source", "chunk_id", "text")
        .withColumn("text_length", char_length("text"))
        .withColumn("search_text", search_text("text"))
        .withColumn(f"contains_{keyword}", contains_keyword("search_text", keyword))
    )


def is_clean(text: str = "text") -> Column:
    """Kept by cleaning: text is not NULL and has at least one character (white space counts)."""
    return F.length(text) > 0


def is_rag_ready(text: str = "text", min_chars: int = RAG_MIN_CHARS) -> Column:
    """Retrieval-ready: text is not NULL and has at least ``min_chars`` characters."""
    return F.length(text) >= min_chars


def clean_chunks(chunks: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Drop NULL and empty texts (white space counts as text); add length, search text, load time."""
    kept = chunks.select("source", "chunk_id", "text").filter(is_clean())
    out = kept.withColumn("text_length", char_length("text")).withColumn("search_text", search_text("text"))
    if loaded_at is not None:
        out = out.withColumn("loaded_at", loaded_at.cast("timestamp"))
    return out


def rag_ready_chunks(chunks: DataFrame, min_chars: int = RAG_MIN_CHARS) -> DataFrame:
    """Chunks of at least ``min_chars`` characters, with ``chunk_key``, length and search text."""
    kept = chunks.select("source", "chunk_id", "text").filter(is_rag_ready("text", min_chars))
    return kept.select(
        chunk_key("source", "chunk_id").alias("chunk_key"),
        "source",
        "chunk_id",
        "text",
        char_length("text").alias("text_length"),
        search_text("text").alias("search_text"),
    )


def keyword_search(rag_ready: DataFrame, keyword: str = DEFAULT_KEYWORD, n: int = SEARCH_PREVIEW_CHARS) -> DataFrame:
    """Unranked case-insensitive substring search with a preview of the text."""
    return rag_ready.filter(contains_keyword("search_text", keyword)).select(
        "chunk_key", "source", "chunk_id", prefix("text", n).alias("preview")
    )


def keyword_hits_per_source(hits: DataFrame) -> DataFrame:
    """``source, hit_count`` over the rows of a keyword search."""
    return hits.groupBy("source").agg(F.count(F.lit(1)).alias("hit_count"))


def chunks_per_source(chunks: DataFrame) -> DataFrame:
    """``source, chunk_count`` for every row, in source order (NULL first)."""
    return (
        chunks.groupBy("source")
        .agg(F.count(F.lit(1)).alias("chunk_count"))
        .orderBy(F.col("source").asc_nulls_first())
    )


def source_summary(chunks: DataFrame) -> DataFrame:
    """Per source: chunks, chunks with text, characters, words, shortest and longest text."""
    length = char_length("text")
    return chunks.groupBy("source").agg(
        F.count(F.lit(1)).alias("chunk_count"),
        F.count("text").alias("text_chunks"),
        F.coalesce(F.sum(length), F.lit(0)).cast("bigint").alias("total_chars"),
        F.coalesce(F.sum(count_words("text")), F.lit(0)).cast("bigint").alias("total_words"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def _tie_break() -> list[Column]:
    return [
        F.col("source").asc_nulls_first(),
        F.col("chunk_id").asc_nulls_first(),
        F.col("text").asc_nulls_first(),
    ]


def longest_chunks(chunks: DataFrame, k: int = TOP_K, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The ``k`` longest non-NULL texts with their length and keyword flag."""
    meta = chunk_metadata(chunks.filter(F.col("text").isNotNull()), keyword)
    top = meta.orderBy(F.col("text_length").desc(), *_tie_break()).limit(k)
    return top.select("source", "chunk_id", "text_length", f"contains_{keyword}")


def shortest_chunks(chunks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` shortest texts of at least one character."""
    kept = chunks.filter(F.length("text") > 0).withColumn("text_length", char_length("text"))
    top = kept.orderBy(F.col("text_length").asc(), *_tie_break()).limit(k)
    return top.select("source", "chunk_id", "text", "text_length")


def short_chunks(chunks: DataFrame, n: int = RAG_MIN_CHARS) -> DataFrame:
    """Chunks whose text is NULL or shorter than ``n`` characters; NULL counts as length 0."""
    length = F.coalesce(char_length("text"), F.lit(0))
    return chunks.filter(length < n).select("source", "chunk_id", "text", length.alias("text_length"))


def chunk_word_counts(chunks: DataFrame) -> DataFrame:
    return chunks.select("source", "chunk_id", count_words("text").alias("word_count"))


def sources_to_inspect(chunks: DataFrame, n: int = RAG_MIN_CHARS) -> DataFrame:
    """Per source with any fault: rows, short texts, NULL ids, gaps in the ids, repeated and conflicting ids."""
    short = F.coalesce(char_length("text"), F.lit(0)) < n
    texts = chunks.groupBy("source", "chunk_id", "text").agg(F.count(F.lit(1)).alias("held"), F.count_if(short).alias("short"))
    ids = texts.groupBy("source", "chunk_id").agg(F.sum("held").alias("held"), F.sum("short").alias("short"), F.count(F.lit(1)).alias("texts"))
    repeated = F.col("chunk_id").isNotNull() & (F.col("held") > 1)
    counts = ids.groupBy("source").agg(
        F.sum("held").alias("chunk_count"),
        F.sum("short").alias("short_texts"),
        F.coalesce(F.sum(F.when(F.col("chunk_id").isNull(), F.col("held"))), F.lit(0)).alias("null_ids"),
        (F.greatest(F.coalesce(F.max("chunk_id") + 1, F.lit(0)), F.lit(0)) - F.count_if(F.col("chunk_id") >= 0)).alias("missing_ids"),
        F.count_if(repeated).alias("repeated_ids"),
        F.count_if(repeated & (F.col("texts") > 1)).alias("conflicting_ids"),
    )
    return counts.filter("short_texts + null_ids + missing_ids + repeated_ids + conflicting_ids > 0")
