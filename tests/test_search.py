"""Ranked search and exact medians against plain Python."""

import math
import random
import re
from statistics import median

from lakeprep.operators.median import exact_median
from lakeprep.operators.search import ranked_search


def test_scores_and_order_equal_a_plain_version(spark):
    draw = random.Random(5)
    words = ["table", "Table", "ÉTÉ", "stream", "x1", "of", "...", "schéma", "٣"]
    rows = [(draw.choice(["a", "b", None]), i % 40, " ".join(draw.choices(words, k=draw.randint(0, 12)))) for i in range(300)]
    rows += rows[:20] + [("c", None, "table"), (None, None, "table")]
    questions = ["Which table? table", "été STREAM", "nothing here", ""]
    terms = lambda text: re.findall(r"[^\W_]+", text.lower())
    chunks = {row: terms(row[2]) for row in rows}
    mean = sum(map(len, chunks.values())) / len(chunks)
    expected = []
    for question in questions:
        scores = {}
        for row, held in chunks.items():
            total = 0.0
            for term in set(terms(question)):
                n, f = sum(term in other for other in chunks.values()), held.count(term)
                total += math.log(1 + (len(chunks) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(held) / mean)
            if round(total, 6) > 0:
                scores[row] = round(total, 6)
        first_null = lambda v: (v is not None, v if v is not None else 0)
        best = sorted(scores, key=lambda r: (-scores[r], first_null(r[0]), first_null(r[1]), r[2]))[:10]
        expected += [(question, k, *row, scores[row]) for k, row in enumerate(best, 1)]
    got = ranked_search(spark.createDataFrame(rows, "source STRING, chunk_id BIGINT, text STRING"), questions)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_search_without_chunks_or_terms_has_no_rows(spark):
    empty = spark.createDataFrame([], "source STRING, chunk_id BIGINT, text STRING")
    assert ranked_search(empty, ["table"]).count() == 0
    assert ranked_search(empty, ["?!"]).count() == 0


def test_medians_are_exact(spark):
    draw = random.Random(7)
    groups = {"hot": 501, "even": 40, None: 7, "one": 1}
    rows = [(g, draw.randint(0, 5000)) for g, n in groups.items() for _ in range(n)] + [("hot", None), ("void", None)]
    got = dict(map(tuple, exact_median(spark.createDataFrame(rows, "g STRING, v BIGINT"), "g", "v", width=100).collect()))
    assert got == {g: median(v for h, v in rows if h == g and v is not None) for g in groups}
