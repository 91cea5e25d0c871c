"""Phrase collocations against a plain count of all phrases."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from lakeprep.llm import phrases

SCHEMA = "text string, lang string, words string"


def plain(rows, least, top):
    size, counts = Counter(), defaultdict(Counter)
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            size[lang or "und"] += len(words)
            for length in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    found = []
    for lang, count in counts.items():
        often = {p for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and count[p[i:j]] == count[p]}
        scored = []
        for p in often - inner:
            score, _, left, right = min((1000 * count[p] * size[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), left, right))
        found += [(lang, k, p.decode(), -a, left, right, size[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_phrases_equal_a_plain_count_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_SHARD_WORDS", 200)
    draw = random.Random(2)
    words = ["of", "the", "The", "New", "York", "Stock", "é", "x\x00y", "a.b", "c\x1cd", "\xa0", "日本"]
    fixed = ["new york stock exchange today", "one two three four five six", "la la la la la la la", "x" * 5000]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 30))) + draw.choice([". ", "\n", " ", "\t"]) + draw.choice(fixed) for _ in range(400)]
    rows = [(t, draw.choice(["en", "de", None]), "clash") for t in texts] + [(None, "en", "clash"), ("", "fr", "clash"), (" ?! ", None, "clash")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, top in ((20, 2000), (5, 7)):
        got = sorted(map(tuple, phrases.collocations(frame, least=least, top=top).collect()))
        assert got == plain(rows, least, top)
        assert got


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([("one two", "en", None)], SCHEMA)).count() == 0


def test_stored_shards_take_few_bytes_a_word():
    words = random.Random(4).choices([f"w{k}" for k in range(200)], k=50_000)
    batch = pa.record_batch([pa.array(["en"]), pa.array([" ".join(words)])], ["lang", "text"])
    (shard,) = phrases._shards(iter([batch]))
    assert len(shard.column("bwt")[0].as_py()) < 2 * len(words)
    assert np.array_equal(np.bincount(phrases._unpacked(shard.column("bwt")[0].as_buffer()))[1:], shard.column("counts")[0].values.to_numpy())


def test_a_large_batch_is_indexed_in_little_memory():
    words = random.Random(5).choices([f"word{k}" for k in range(500)], k=1_200_000)
    texts = [" ".join(words[k : k + 600]) for k in range(0, len(words), 600)]
    batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    tracemalloc.start()
    sizes = [shard.column("counts")[0].values.to_numpy().sum() for shard in phrases._shards(iter([batch]))]
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(sizes) == len(words)
    assert most < 10 * batch.nbytes


def keyed_shard(words, keys):
    batch = pa.record_batch([pa.array(["en"]), pa.array([" ".join(words)])], ["lang", "text"])
    (shard,) = phrases._shards(iter([batch]))
    return shard.append_column("keys", pa.array([keys(len(shard.column("words")[0]))]))


def everything(lengths):
    return [np.full(phrases._BITS // 8 + 1, 255, np.uint8)] * lengths


def test_rare_pairs_leave_a_shard_in_few_rows_and_bytes():
    words = random.Random(6).choices([f"w{k}" for k in range(5000)], k=200_000)
    shard = keyed_shard(words, lambda n: np.random.default_rng(6).integers(-(1 << 63), 1 << 63, n))
    sent = phrases._counted_places(shard, everything(1), 8)
    pairs = Counter(zip(words, words[1:]))
    counts = np.concatenate([phrases._unpacked(n.as_buffer()) for n in sent.column("counts")])
    assert sent.num_rows == 8
    assert counts.sum() == pairs.total()
    assert sum(len(x.as_py()) for name in ("places", "counts") for x in sent.column(name)) < 4 * len(pairs)


def test_phrases_that_share_a_place_are_told_apart():
    words = random.Random(7).choices(["a", "b", "c", "d"], k=2000)
    shard = keyed_shard(words, lambda n: np.zeros(n, np.int64))
    sent = phrases._counted_phrases(shard, everything(3), 8)
    assert sent.num_rows == 1
    got = dict(zip(sent.column("phrases")[0].as_py(), sent.column("counts")[0].as_py(), strict=True))
    assert got == Counter(" ".join(words[i : i + n]) for n in range(2, 6) for i in range(len(words) - n + 1))
