"""From raw documents to a training mix: filter, deduplicate, decontaminate, clean, mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``docs``
are the documents that the stage before kept, and ``data_dir`` holds the tables
``labels`` and ``benchmark``. All stages but the last return the columns they
were given. Rows that share a ``doc_id`` are treated as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.common import stored
from lakeprep.llm.decontamination import find_phrases, index_documents
from lakeprep.llm.mixing import mix_sources
from lakeprep.llm.quality import fitted_quality_score
from lakeprep.llm.secrets import redacted
from lakeprep.llm.simhash import near_duplicates
from lakeprep.sources.tables import read_input

GOOD_ENOUGH = 0.3


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the listed ids. The list is written first, so that Spark knows its size when it picks the join."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score, learned from ``labels``, is below 0.3."""
    score = fitted_quality_score(docs, read_input(spark, data_dir, "labels"))
    return docs.filter(score >= GOOD_ENOUGH)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose SimHash fingerprints are linked."""
    groups = near_duplicates(docs, shingle_words=3, distance=3)
    return _without(docs, groups.filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item, also with each up to one place off."""
    found = find_phrases(index_documents(docs), read_input(spark, data_dir, "benchmark"), window=10, slack=1)
    return _without(docs, found.filter(F.size("near_item_ids") > 0))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark, and correct ``n_chars`` where a text changed."""
    hidden = docs.withColumn("text", redacted("text"))
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, each with ``copies``, how often it is to be read, and ``taken``, its words in all copies."""
    mix = mix_sources(docs).groupBy("doc_id").agg(*(F.max(c).alias(c) for c in ("size", "source_size", "target", "copies")))
    added = mix.filter("copies > 0").withColumn("taken", F.col("size") * F.col("copies"))
    # The mix has a row for every document taken, so it is never one to broadcast.
    return docs.drop(*(c for c in added.columns if c != "doc_id")).join(added.hint("merge"), "doc_id")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", hide_secrets),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read back."""
    docs = read_input(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
