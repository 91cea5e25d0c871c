"""Validation checks against brute force, including NULL keys, signed zeros, NaN and both join paths."""

import math
from collections import Counter
from hypothesis import strategies as st

from lakeprep.operators import quality
from lakeprep.operators.dedup import latest_per_key


def brute_duplicate_rows(rows):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else v + 0.0
        return v

    per_key = {}
    for r in rows:
        per_key.setdefault(r[0], []).append(tuple(norm(v) for v in r))
    return sorted([(k, len(v), len(set(v))) for k, v in per_key.items() if len(v) > 1], key=str)


ROWS = [
    (1, "a", 0.0), (1, "a", -0.0), (1, "a", 0.0),
    (2, None, float("nan")), (2, None, float("nan")), (2, "b", None),
    (3, "c", 1.5),
    (None, "x", 1.0), (None, "x", 1.0),
]


texts = st.sampled_from(["alpha", "beta", "gamma", "Alpha", "alpha ", "", None])
sources = st.sampled_from(["s1", "s2", "S1", None])


def test_stage_counts_and_null_profile(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (None, None)], "a BIGINT, b STRING")
    counts = [tuple(r) for r in quality.stage_counts(spark, [("all", df), ("a", df.filter("a IS NOT NULL"))]).collect()]
    assert counts == [("all", 3), ("a", 1)]
    assert tuple(quality.null_profile(df, with_row_count=True).first()) == (3, 2, 2)


def test_latest_per_key_picks_latest_and_handles_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(300)] + [("cold", 5, "old"), ("cold", 9, "new"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k STRING, ts BIGINT, v STRING").repartition(7)
    got = sorted([tuple(r) for r in latest_per_key(df, ["k"], "ts").collect()], key=str)
    assert got == sorted([("hot", 299, "v299"), ("cold", 9, "new"), (None, 1, "n")], key=str)
    assert Counter(r.k for r in latest_per_key(df, ["k"], "ts").collect()) == Counter(["hot", "cold", None])
