"""Operators on documents against brute force, exact round trips and small odd rows."""

import os
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakeprep.llm import decontamination, mixing, pii, secrets, simhash, tokens
from lakeprep.llm.common import word_count
from lakeprep.session import local_path

# Made up: odd texts, copies and ties.
TEXTS = [None, "", " \n\t", "one", "one two", "One TWO three four", "one two three four", "a\x1cb \x85 c\xa0d", "İ J̌ ǰ ß é é", "it's we'll <|endoftext|> 12½", "x" * 70_000, "日本語 テスト, ok", "w " * 20_000]
SCHEMA = "doc_id long, text string, source string, size long, copies string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, ["b", "a", None][i % 3], -1, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprint_groups_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = [0, 0, *(int(c) ^ sum(1 << int(b) for b in random.choice(40, random.integers(0, 7), replace=False)) for c in np.repeat(centres, 60))]
    nodes = np.array(sorted(set(prints)), np.uint64)
    near = np.bitwise_count(nodes[:, None] ^ nodes[None, :]) <= 3
    expected = np.arange(len(nodes))
    while (better := np.where(near, expected[None, :], len(nodes)).min(axis=1)).tolist() != expected.tolist():
        expected = better
    classes = spark.createDataFrame([(int(p.view(np.int64)), i) for i, p in enumerate(nodes)], "print long, node long")
    for most in (50, 1 << 15):  # with and without crowded buckets
        rows = simhash._buckets(classes, 3, most).repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
        links = rows.mapInArrow(lambda batches: simhash._search_buckets(batches, 3), "node long, linked long")
        got = {r.node: r.component for r in simhash.smallest_reachable(links).collect()}
        assert [got.get(i, i) for i in range(len(nodes))] == expected.tolist()


def test_fingerprint_bits_match_spark_hashes(spark, odd):
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for t in TEXTS]
    shingles = [(i, " ".join(w[k : k + 3])) for i, w in enumerate(words) for k in range(max(1, len(w) - 2) if w else 0)]
    hashes = defaultdict(list)
    for i, h in spark.createDataFrame(shingles, "i int, s string").select("i", F.xxhash64("s")).collect():
        hashes[i].append(h % (1 << 64))
    got = {r.doc_id: r for r in simhash.near_duplicates(odd).collect()}
    for i in range(len(TEXTS)):
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes[i]) > len(hashes[i]))
        assert got[i].fingerprint % (1 << 64) == bits
    assert (got[6].component_id, got[2].component_id) == (5, 0)


def test_phrases_match_brute_force(spark):
    random = np.random.default_rng(5)
    text = lambda n: " ".join(random.choice(["a", "B", "c3", "é"], n))
    docs = [(i, text(int(n))) for i, n in enumerate(random.integers(0, 60, 80))] + [(80, None), (81, "")]
    items = [(1, "a b c3 é a"), (1, "a b c3 é a"), (2, "é-é"), (3, None), (4, "B b a A c3 c3 a")]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    found = decontamination.find_phrases(decontamination.index_documents(frame(docs, "doc_id")), frame(items, "item_id"), window=4, slack=1)
    got = {r.doc_id: r for r in found.withColumn("n_hit", decontamination.covered_words("hits")).collect()}
    words = lambda t: re.findall(r"[a-z0-9é]+", (t or "").lower())
    for doc_id, content in docs:
        own, hit, owners = words(content), set(), set()
        for item_id, phrase in items:
            parts = words(phrase)
            for window in [parts[k : k + 4] for k in range(max(1, len(parts) - 3) if parts else 0)]:
                for start in range(len(own) - len(window) + 1):
                    if own[start : start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        owners.add(item_id)
        row = got[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(own), len(hit), sorted(owners))
        assert owners <= set(row.near_item_ids)


def test_passages_with_an_inserted_word_are_found(spark, scratch):
    words = [f"w{k}" for k in range(20)]
    changed = [*words[:5], "new", *words[5:14], "new", *words[14:]]
    docs = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(reversed(words)))]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(7, " ".join(words))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: (r.n_hit, r.contaminated, r.near_items) for r in decontamination.benchmark_passages_in_documents(spark, scratch).collect()}
    assert got == {1: (20, True, "7"), 2: (0, False, "7"), 3: (0, False, "")}
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, documents, scratch).collect()] == [3]


def test_index_files_are_read_a_few_segments_at_a_time(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(270_000)), lambda k: F.concat(F.lit("w"), k.cast("string")))
    docs = spark.range(12, numPartitions=1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    index = decontamination.index_documents(docs)
    files = [pq.ParquetFile(local_path(f)).metadata for f in index.inputFiles()]
    groups = [f.row_group(k) for f in files for k in range(f.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 12
    assert max(g.total_byte_size for g in groups) < 16 << 20


def test_phrase_search_is_not_left_to_readers_of_its_result(spark):
    frame = lambda name: spark.createDataFrame([(1, "one two three")], f"{name} long, text string")
    found = decontamination.find_phrases(decontamination.index_documents(frame("doc_id")), frame("item_id"), window=2)
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.doc_id, r.item_ids) for r in found.collect()] == [(1, [1])]


def test_mix_reaches_targets_and_repeats(spark, odd, monkeypatch):
    monkeypatch.setattr(mixing, "_CELL_ROWS", 16)
    monkeypatch.setattr(mixing, "_FAN_IN", 3)
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") * 7 % 90).cast("int")).alias("text"), F.when(F.col("id") % 9 < 7, "big").when(F.col("id") % 9 == 7, "small").alias("source"))
    rows = mixing.mix_sources(docs).collect()
    taken = defaultdict(int)
    for row in rows:
        assert 0 <= row.copies <= 3
        taken[row.target, row.source_size] += row.size * row.copies
    assert sum(target for target, _ in taken) == pytest.approx(sum(size for _, size in taken))
    for (target, size), words in taken.items():
        assert target <= 3 * size and abs(words - target) <= 90
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()))
    assert {r.doc_id: r["size"] for r in mixing.mix_sources(odd).collect()}[12] == 20_000


def test_mix_of_a_source_with_one_text_and_one_empty_text(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "", "x"), (3, "a b", "y"), (4, None, "y")], "doc_id long, text string, source string")
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    assert copies[2] == copies[4] == 0 and copies[1] + copies[3] > 0


def test_tokens_match_the_library(odd):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    got = {r[0]: r[1] for r in odd.select("doc_id", tokens.token_count(odd, file)).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}


def test_weak_secrets_count_only_together(spark):
    # Made-up credentials.
    key, bare = "AKIA" + "Q7" * 8, "aB3" * 12
    texts = [f"id {key} then {bare} at https://store.example/x", f"only {bare} here", f"{key}{' far' * 300} {bare}", f"api_key = '{bare}'", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("s", secrets.secret_spans("text")).withColumn("clean", secrets.redacted("text")).orderBy("i").collect()
    assert [[s.kind for s in r.s] for r in rows] == [["access", "secret", "endpoint"], [], ["access"], ["assign"], [], []]
    assert rows[0].clean == "id [secret] then [secret] at [secret]" and rows[4].clean is None


def test_user_name_and_endpoint_belong_to_an_assigned_password(spark):
    # Made-up credentials.
    texts = ["username: alice\npassword: correct-horse-7\nhttps://host.example/x", "username: alice\nhttps://host.example/x", "token: correct-horse-7 for https://host.example/x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", secrets.secret_spans("text").alias("s"), secrets.redacted("text").alias("clean")).orderBy("i").collect()
    assert [[s.kind for s in r.s] for r in rows] == [["identifier", "assign", "endpoint"], [], ["assign", "endpoint"]]
    assert [r.clean for r in rows] == ["[secret]\n[secret]\n[secret]", texts[1], "[secret] for [secret]"]


def test_cards_beside_other_numbers_are_replaced(spark):
    # Made-up numbers around well-known test cards.
    card, amex, long = "4111 1111 1111 1111", "3782 822463 10005", "6304 0000 0000 0000 000"
    beside = ["{} 12/26", "{} 123", "12 {}", "12 {} 123", "2024 {}", "{} 2026", "{} 555-234-4567", "{} 123-45-6789", "{}"]
    texts = [(shape, shape.format(c), c) for c in (card, card.replace(" ", ""), card.replace(" ", "-"), amex) for shape in beside] + [("{}", long, long)]
    rows = pii.pseudonymised(spark.createDataFrame(texts, "shape string, text string, card string"), "k").collect()
    alone = {r.card: r.text for r in rows if r.shape == "{}"}
    assert all(new != old for old, new in alone.items())
    for row in rows:
        other = re.search(r"\d{3}-\d{2,3}-\d{4}", row.shape)
        assert row.n_replaced == (2 if other else 1), row
        assert alone[row.card] in row.text and (other or row.text == row.shape.format(alone[row.card])), row


def test_pseudonyms_are_valid_linked_and_distinct(spark):
    number, high, low = F.col("id"), 7, 9
    pairs = spark.range(63).select(pii.permuted(F.floor(number / low), number % low, high, low, "k", "t").alias("p")).select("p.*").collect()
    assert sorted((p.high, p.low) for p in pairs) == [(a, b) for a in range(high) for b in range(low)]
    # Made-up personal data; the last two are not valid.
    texts = ["pay 4111 1111 1111 1111 on 2024-02-29", "card 4111 1111 1111 1111", "4111 1111 1111 1112 or 2023-02-29", None]
    rows = pii.pseudonymised(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), "k").orderBy("i").collect()
    assert [r.n_replaced for r in rows] == [2, 1, 0, 0]
    card = re.search(r"\d{4}( \d{4}){3}", rows[0].text)[0]
    assert card in rows[1].text and card != "4111 1111 1111 1111" and rows[2].text == texts[2] and rows[3].text is None
    digits = [int(c) for c in reversed(card.replace(" ", ""))]
    assert sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def test_no_two_dates_share_a_pseudonym(spark):
    days = spark.range(366 * 9).select(F.explode(F.array(F.lit("1896-01-01"), F.lit("1999-06-01"))).alias("first"), "id").select(F.date_add(F.col("first").cast("date"), F.col("id").cast("int")).alias("day"))
    for forms in (["yyyy-MM-dd"], ["dd/MM/yyyy", "MM/dd/yyyy"]):
        values = days.select(F.explode(F.array(*(F.date_format("day", form) for form in forms))).alias("old")).distinct()
        new = values.select("old", pii.pseudonym(F.col("old"), "k").alias("new"))
        readable = F.coalesce(*(F.try_to_date("new", form) for form in forms)).isNotNull()
        total, distinct, valid = new.agg(F.count("*"), F.count_distinct("new"), F.count_if(readable)).first()
        assert total == distinct == valid


def test_times_account_numbers_and_phones_of_other_countries(spark):
    # Made-up personal data around published example numbers; the last two are none.
    texts = ["2024-03-05T10:00:00Z", "born 12.03.1899", "GB82 WEST 1234 5698 7654 32", "+44 20 7946 0958", "+442079460958", "020 7946 0958", "REF1 4111 1111 1111 1111", "AB12 4111 1111 1111 1111", "GB83 WEST 1234 5698 7654 32", "2024-03-05Thing"]
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "i int, text string, _values string")
    rows = pii.pseudonymised(docs, "k").orderBy("i").collect()
    assert [r.n_replaced for r in rows] == [1] * 8 + [0, 0] and {r._values for r in rows} == {"kept"}
    assert rows[0].text.endswith("T10:00:00Z") and all((r.text == old) == (r.n_replaced == 0) for r, old in zip(rows, texts, strict=True))
    account = rows[2].text.replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert rows[3].text.replace(" ", "") == rows[4].text and rows[6].text[5:] == rows[7].text[5:]


def test_empty_tables_give_empty_results(spark, empty):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert decontamination.find_phrases(decontamination.index_documents(empty), items).count() == 0
    assert empty.select(secrets.secret_spans("text"), word_count("text")).count() == 0
    assert pii.pseudonymised(empty, "k").count() == 0
