"""White-space handling and word counts agree with Python's str methods."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeprep.functions.text import PY_WHITESPACE, chunk_key, count_words, split_word_count, strip_whitespace

ODD = ["", " a b ", "a b", "a\tb\nc", None, "a b", "　x\u001c", "\n\n", " a ", "ß ẞ"]


def test_whitespace_set_is_pythons():
    assert PY_WHITESPACE == "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, t STRING")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("t"))).collect()]


def test_word_counts_examples(spark):
    assert _apply(spark, ["", " a b ", "a b", "a\tb\nc", None], count_words) == [0, 2, 2, 3, None]
    assert _apply(spark, ["", " a b ", "a b", "a\tb\nc", None], split_word_count) == [1, 4, 1 + 1, 3, None]
    assert _apply(spark, ["a b"], count_words) == [2]
    assert _apply(spark, ["a b"], split_word_count) == [1]


def test_strip_and_count_match_python_on_odd_values(spark):
    assert _apply(spark, ODD, strip_whitespace) == [None if v is None else v.strip() for v in ODD]
    assert _apply(spark, ODD, count_words) == [None if v is None else len(v.split()) for v in ODD]


text_chars = st.sampled_from(list("ab ßİ\t\n\r\x0b\x0c\x1c\x1f 　 \u0085é字​"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(text_chars, max_size=12), min_size=1, max_size=8))
def test_strip_and_words_property(spark, values):
    assert _apply(spark, values, strip_whitespace) == [v.strip() for v in values]
    assert _apply(spark, values, count_words) == [len(v.split()) for v in values]


def test_chunk_key_skips_null_parts(spark):
    df = spark.createDataFrame([("a", 0), (None, 3), ("b", None), (None, None)], "source STRING, chunk_id BIGINT")
    assert [r[0] for r in df.select(chunk_key("source", "chunk_id")).collect()] == ["a:0", "3", "b", ""]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_upper_is_pythons_full_case_mapping(spark, data_root, folder):
    import pyarrow.parquet as pq

    from lakeprep.jobs.event_jobs import topic_upper

    rows = pq.read_table(f"{data_root}/{folder}/topic_events.parquet", columns=["event_id", "topic"]).to_pylist()
    expected = sorted(((r["event_id"], r["topic"], None if r["topic"] is None else r["topic"].upper())
                       for r in rows), key=str)
    got = sorted([tuple(r) for r in topic_upper(spark, f"{data_root}/{folder}").collect()], key=str)
    assert got == expected


def test_upper_maps_one_character_to_several(spark):
    assert _apply(spark, ["straße", "ﬁne", " x "], F.upper) == ["STRASSE", "FINE", " X "]


def test_split_word_count_of_null_is_null_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert _apply(spark, [None, "a b"], split_word_count) == [None, 2]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
