"""Chunk cleaning, keys and search on small odd rows: thresholds, blanks, NULL keys, keyword case."""

from pyspark.sql import functions as F

from lakeprep.operators import chunks as ops

ROWS = [
    ("a.pdf", 0, None),
    ("a.pdf", 1, ""),
    ("a.pdf", 2, " "),
    ("a.pdf", 3, "x" * 19),
    ("a.pdf", 4, "y" * 20),
    (None, 5, "Apache SPARK handles this chunk"),
    ("b.pdf", None, "a sparkline of the data, enough text"),
    ("b.pdf", 0, "İstanbul ends here, with no keyword"),
]


def df(spark):
    return spark.createDataFrame(ROWS, "source STRING, chunk_id BIGINT, text STRING")


def test_clean_keeps_whitespace_and_drops_null_or_empty(spark):
    kept = ops.clean_chunks(df(spark), loaded_at=F.current_timestamp())
    assert sorted(r.chunk_id for r in kept.collect() if r.chunk_id is not None) == [0, 2, 3, 4, 5]
    assert len({r.loaded_at for r in kept.collect()}) == 1


def test_rag_ready_threshold_and_keys(spark):
    rag = {r.chunk_key: r for r in ops.rag_ready_chunks(df(spark)).collect()}
    assert sorted(rag) == ["5", "a.pdf:4", "b.pdf", "b.pdf:0"]
    assert rag["b.pdf:0"].search_text.startswith("i̇stanbul")


def test_short_chunks_partition_the_rows_with_rag_ready(spark):
    short = ops.short_chunks(df(spark))
    assert short.count() + ops.rag_ready_chunks(df(spark)).count() == len(ROWS)
    assert [r.text_length for r in short.filter(F.col("text").isNull()).collect()] == [0]


def test_keyword_case_does_not_matter(spark):
    rag = ops.rag_ready_chunks(df(spark))
    lower = sorted(r.chunk_key for r in ops.keyword_search(rag, "spark").collect())
    upper = sorted(r.chunk_key for r in ops.keyword_search(rag, "SPARK").collect())
    assert lower == upper == ["5", "b.pdf"]
    assert ops.keyword_search(rag, "").count() == rag.count()
    assert ops.keyword_search(rag, "spark handles").count() == 1
