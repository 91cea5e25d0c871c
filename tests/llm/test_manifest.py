"""The Merkle manifest against a plain tree, with odd records."""

import hashlib

import pytest

from lakeprep.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(records):
    """Subtree, root, proof and folded digest by record, level by level in plain Python."""

    def tree(nodes):
        paths, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for k, place in enumerate(at):
                run = place - place % 3
                paths[k].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 3])))
                at[k] = place // 3
            nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        return nodes[0], paths

    sources = sorted({r[1] for r in records}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in records if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])) for s in sources}
    trees = {s: tree([r[2] for r in own[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    found = []
    for source, above in zip(sources, upper, strict=True):
        subtree, paths = trees[source]
        for record, path in zip(own[source], paths, strict=True):
            folded, siblings = record[3], ""
            for before, after in path + above:
                folded, siblings = sha(before + folded + after), siblings + before + after
            found.append((record[0], record[2], subtree, root, sha(siblings), folded))
    return sorted(found, key=str)


@pytest.mark.parametrize("sizes", [{"only": 1}, {"only": 2}, {None: 1, "a": 3, "b": 10, "é": 28, "z": 1}, {f"s{k}": 1 for k in range(11)}])
@pytest.mark.parametrize("height", [1, 2, 6])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, sizes, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "_BLOCK", 3**height)
    records = [(k, source, sha(f"{source}{k}"), sha(f"{source}{k}{'changed' * (k % 4 == 1)}")) for source, n in sizes.items() for k in range(n)]
    got = manifest.manifest_proofs(spark.createDataFrame(records, "id long, source string, digest string, claimed string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain(records)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    records = [(None, "a", sha("x"), sha("x")), (1, "a", sha("y"), sha("y")), (1, "a", sha("y"), sha("y")), (2, None, sha("z"), sha("other"))]
    frame = spark.createDataFrame([(*r, "more") for r in records], "id long, source string, digest string, claimed string, block string")
    assert sorted(map(tuple, manifest.manifest_proofs(frame).collect()), key=str) == plain(records)
    assert manifest.manifest_proofs(frame.limit(0)).count() == 0


def test_a_record_digest_tells_null_from_empty_and_keeps_fields_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("", "ab"), ("a", "b"), ("ab", ""), ("-", "é")], "a string, b string")
    got = [r[0] for r in rows.select(manifest.record_digest("a", "b")).collect()]
    assert got == [sha(t) for t in ("-2:ab", "0:2:ab", "1:a1:b", "2:ab0:", "1:-2:é")]
