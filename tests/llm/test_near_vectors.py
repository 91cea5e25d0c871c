"""Groups of near vectors against all pairs."""

import numpy as np

from lakeprep.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def plain(rows, least=0.93):
    ids = [r[0] for r in rows]
    usable = [r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    near = np.zeros((len(rows), len(rows)), bool)
    units = [np.array(r[1], np.float32).astype(float) if ok else None for r, ok in zip(rows, usable, strict=True)]
    for i in np.flatnonzero(usable):
        for j in np.flatnonzero(usable):
            if i != j and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j]):
                near[i, j] = units[i] @ units[j] / np.sqrt((units[i] @ units[i]) * (units[j] @ units[j])) >= least
    reach, before = np.array(ids), None
    while not np.array_equal(before, reach):
        before = reach.copy()
        for i in range(len(rows)):
            reach[i] = min([reach[i], *reach[near[i]]])
    return sorted((i, int(n), int(r), bool(i == r)) for i, n, r in zip(ids, near.sum(axis=1), reach, strict=True))


def test_links_and_groups_equal_all_pairs_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "_SHARD_NODES", 64)
    monkeypatch.setattr(near_vectors, "_MOST_NODES", 96)
    random = np.random.default_rng(4)
    vectors = random.standard_normal((260, 16))
    dense = random.standard_normal(16) + 0.03 * random.standard_normal((90, 16))  # more near copies than a shard holds
    chain = np.cumsum(np.vstack([random.standard_normal(16), 0.07 * random.standard_normal((30, 16))]), axis=0)
    rows = [(i, v.tolist(), int(random.integers(2)), "x") for i, v in enumerate([*vectors, *dense, *chain])]
    rows += [(900 + i, rows[i][1], rows[i][2], "copy") for i in range(0, 380, 9)] + [(999, rows[0][1], 1 - rows[0][2], "other label")]
    random.shuffle(rows)
    got = sorted(map(tuple, near_vectors.near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == plain(rows)


def test_unusable_vectors_have_no_links(spark):
    rows = [(1, None, 1, ""), (2, [0.0, 0.0], 1, ""), (3, [1.0, None], 1, ""), (4, [1.0, float("inf")], 1, ""), (5, [1.0, 0.0], None, ""), (6, [1.0, 0.0], 1, ""), (7, [2.0, 0.0], 1, ""), (8, [1.0], 1, ""), (9, [], 1, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, near_vectors.near_vector_groups(frame).collect())) == plain(rows)
    assert near_vectors.near_vector_groups(frame.limit(0)).count() == 0
