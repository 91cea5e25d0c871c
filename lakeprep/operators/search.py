"""Ranked search in text chunks: relevance by term frequency, rarity and chunk length (BM25)."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.text import search_text

#: Runs of letters and decimal digits of any script.
TERM = r"[\p{L}\p{Nd}]+"


def terms(text: Column | str) -> Column:
    """The terms of a text in order, lower-cased; none for NULL."""
    return F.coalesce(F.regexp_extract_all(search_text(text), F.lit(TERM), F.lit(0)), F.array().cast("array<string>"))


def ranked_search(chunks: DataFrame, questions: list[str], top: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``top`` best chunks per question: ``question, position, source, chunk_id, text, score``.

    ``chunks`` has ``source, chunk_id, text``; repeated rows count once. One pass
    takes the statistics of the questions' terms and one scores every chunk by
    itself, so only chunks with a score are ranked and each task sends its best
    alone. Ties go by source, chunk id and text. Questions without a term that
    occurs in the chunks have no rows.
    """
    spark = chunks.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string").withColumn("terms", F.array_distinct(terms("question"))).collect()
    words = sorted({t for row in asked for t in row["terms"]})
    if not words:
        return chunks.select(F.lit("").alias("question"), F.lit(0).alias("position"), "source", "chunk_id", "text", F.lit(0.0).alias("score")).limit(0)
    split = chunks.select("source", "chunk_id", "text").distinct().withColumn("terms", terms("text"))
    holds = [F.count_if(F.array_contains("terms", w)) for w in words]
    total, length, *holding = split.agg(F.count(F.lit(1)), F.coalesce(F.avg(F.size("terms")), F.lit(0.0)), *holds).first()
    if not length:
        length = 1.0
    rarity = {w: math.log(1 + (total - n + 0.5) / (n + 0.5)) for w, n in zip(words, holding, strict=True)}

    def score(word: str) -> Column:
        times = F.size(F.filter("terms", lambda t: t == word))
        return F.lit(rarity[word] * (k1 + 1)) * times / (times + F.lit(k1) * (F.lit(1 - b) + F.lit(b / length) * F.size("terms")))

    scores = F.array(*(F.struct(F.lit(row["question"]).alias("question"), F.round(reduce(Column.__add__, map(score, row["terms"]), F.lit(0.0)), 6).alias("score")) for row in asked))
    found = split.filter(F.arrays_overlap("terms", F.array(*map(F.lit, words)))).select("source", "chunk_id", "text", F.explode(scores).alias("found"))
    best = Window.partitionBy("question").orderBy(F.desc("score"), "source", "chunk_id", "text")
    ranked = found.select("found.question", "source", "chunk_id", "text", "found.score").filter("score > 0").withColumn("position", F.row_number().over(best))
    return ranked.filter(F.col("position") <= top).select("question", "position", "source", "chunk_id", "text", "score")
