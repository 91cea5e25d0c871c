"""Benchmark passages in training documents, through a stored positional inverted index.

``index_documents`` writes the index: each row is a segment, which holds for
every word of a run of documents the sorted positions at which it stands.
``find_phrases`` looks phrases up in it. Within a segment it starts from the
postings of a phrase's rarest word, shifts them by the word's place in the
phrase and intersects them with the postings of the next rarer words. With
``slack`` the other words may stand that many places off (a proximity match).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.common import LARGE_ROWS, stored, sums_between, text_blocks, text_bytes
from lakeprep.sources.tables import read_input

_SEGMENT_BYTES = 3 << 19
_PHRASES_AT_ONCE = 1 << 17
_CANDIDATES_AT_ONCE = 1 << 19
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_SEGMENT = "segment string, doc_ids array<long>, doc_words array<int>, terms array<string>, term_counts array<int>, positions array<int>"
_MATCH = "segment string, place int, n_hit long, item_ids array<long>, near_item_ids array<long>, starts array<int>, ends array<int>"


class _Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _words(text: bytes) -> tuple[pa.ChunkedArray, np.ndarray]:
    """The words between spaces, and where each begins. The text is read in parts of about 1 MB."""
    words, begins, start = [], [np.zeros(0, np.int64)], 0
    for block in text_blocks(text):
        raw = np.frombuffer(block, np.uint8)
        inside = raw != 32
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        ends = np.cumsum(np.append(0, edges[1::2] - edges[::2]))
        words.append(pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(raw[inside])))
        begins.append(edges[::2] + start)
        start += len(block)
    return pa.chunked_array(words, pa.large_string()), np.concatenate(begins)


def _segment(name: str, ids: list, texts: list[bytes]) -> pa.RecordBatch:
    words, begins = _words(b" ".join(texts))
    encoded = words.combine_chunks().dictionary_encode()
    numbers = encoded.indices.to_numpy().astype(np.int64)
    ends = np.cumsum([len(text) + 1 for text in texts])
    # Sorting word and position as one number is several times faster than a stable sort by word.
    positions = np.sort((numbers << 32) + np.arange(len(numbers))) & 0xFFFFFFFF
    columns = [
        pa.array(ids, pa.int64()), pa.array(np.diff(np.searchsorted(begins, ends), prepend=0), pa.int32()), encoded.dictionary.cast(pa.string()),
        pa.array(np.bincount(numbers, minlength=len(encoded.dictionary)), pa.int32()), pa.array(positions, pa.int32()),
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array([name]), *(pa.ListArray.from_arrays([0, len(column)], column) for column in columns)],
        ["segment", "doc_ids", "doc_words", "terms", "term_counts", "positions"],
    )


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of whole documents with about 1.5 MB of text."""
    task, number, size = TaskContext.get().partitionId(), 0, 0
    ids, texts = [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
            ids.append(doc_id)
            texts.append(text.translate(_FOLD))
            size += len(text) + 1
            if size >= _SEGMENT_BYTES:
                yield _segment(f"{task}-{number}", ids, texts)
                ids, texts, number, size = [], [], number + 1, 0
    if ids:
        yield _segment(f"{task}-{number}", ids, texts)


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the positional index of whole texts to the shared folder and return it.

    Words are runs of digits, ASCII letters (lower-cased) and all non-ASCII
    characters. NULL and empty texts are listed as documents without words.
    """
    return stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_segments, _SEGMENT), "positional-index", LARGE_ROWS)


@dataclass
class Phrases:
    """Phrases as rows of word numbers; -1 fills short rows up."""

    words: list[str]
    rows: np.ndarray
    items: np.ndarray


def phrase_blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    """All windows of ``window`` neighbouring words of the items, in blocks of bounded size.

    An item with fewer words, but not none, is one shorter window.
    """
    rows, owners, vocabulary = [], [], _Vocabulary()
    block = lambda: Phrases(list(map(bytes.decode, vocabulary)), np.array(rows, np.int32).reshape(-1, window), np.array(owners, np.int64))
    for item in items.select(F.col(id_col).cast("long"), F.col(text_col)).filter(F.col(id_col).isNotNull()).toLocalIterator():
        words = (item[1] or "").encode().translate(_FOLD).split()
        for start in range(max(1, len(words) - window + 1) if words else 0):
            rows.append([vocabulary[w] for w in words[start : start + window]] + [-1] * (window - len(words)))
            owners.append(item[0])
            if len(rows) == _PHRASES_AT_ONCE:
                yield block()
                rows, owners, vocabulary = [], [], _Vocabulary()
    if rows:
        yield block()


def _occurrences(keys: np.ndarray, first: np.ndarray, sizes: np.ndarray, rows: np.ndarray, doc_ends: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Phrase, span and exactness of every match. ``keys`` has word * 2^32 + position, in order."""
    length = (rows >= 0).sum(axis=1)
    postings = np.where(rows >= 0, sizes[rows], np.iinfo(np.int64).max)
    rarest = np.argsort(postings, axis=1, kind="stable")
    many = np.take_along_axis(postings, rarest[:, :1], axis=1)[:, 0]
    found = np.flatnonzero(many)
    for part in np.split(found, np.flatnonzero(np.diff(np.cumsum(many[found]) // _CANDIDATES_AT_ONCE)) + 1):
        counts = many[part]
        phrase = np.repeat(part, counts)
        place = rarest[phrase, 0]
        run = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
        anchor = keys[first[rows[phrase, place]] + run] & 0xFFFFFFFF
        start, doc = anchor - place, np.searchsorted(doc_ends, anchor, side="right")
        begin, end = np.concatenate([[0], doc_ends])[doc], doc_ends[doc]
        for k in range(rows.shape[1]):
            place = rarest[phrase, k]
            due, word = start + place, rows[phrase, place].astype(np.int64)
            low, high = np.maximum(due - slack, begin), np.minimum(due + slack, end - 1)
            at = np.searchsorted(keys, (word << 32) + low)
            fits = (word < 0) | (low <= high) & (keys[np.minimum(at, len(keys) - 1)] <= (word << 32) + high) & (at < len(keys))
            phrase, start, begin, end = phrase[fits], start[fits], begin[fits], end[fits]
        exact = (start >= begin) & (start + length[phrase] <= end)
        for k in range(rows.shape[1] if slack else 0):
            word = rows[phrase, k].astype(np.int64)
            due = (word << 32) + start + k
            exact &= (word < 0) | (keys[np.minimum(np.searchsorted(keys, due), len(keys) - 1)] == due)
        yield phrase, np.stack([np.maximum(start, begin), np.minimum(start + length[phrase], end)]), exact


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, slack: int) -> Iterator[pa.RecordBatch]:
    """One row per document with a match in each segment."""
    for batch in batches:
        for k in range(batch.num_rows):
            name, words, terms, counts, positions = (batch.column(c)[k] for c in ("segment", "doc_words", "terms", "term_counts", "positions"))
            sizes = counts.values.to_numpy().astype(np.int64)
            doc_ends = np.cumsum(words.values.to_numpy(), dtype=np.int64)
            if not len(sizes):
                continue
            keys = (np.repeat(np.arange(len(sizes)), sizes) << 32) + positions.values.to_numpy()
            number = pc.index_in(pa.array(phrases.words, terms.values.type), value_set=terms.values).fill_null(len(sizes)).to_numpy().astype(np.int64)
            sizes, first = np.append(sizes, 0), np.concatenate([[0], np.cumsum(sizes)])
            rows = np.where(phrases.rows >= 0, number[phrases.rows], -1)
            yield from _matched(name, rows, phrases.items, keys, first, sizes, doc_ends, slack)


def _matched(name: pa.Scalar, rows: np.ndarray, items: np.ndarray, keys: np.ndarray, first: np.ndarray, sizes: np.ndarray, doc_ends: np.ndarray, slack: int) -> Iterator[pa.RecordBatch]:
    edge = np.zeros(doc_ends[-1] + 1, np.int32)
    owned: dict[str, list[np.ndarray]] = {"exact": [], "near": []}
    for phrase, (start, end), exact in _occurrences(keys, first, sizes, rows, doc_ends, slack):
        np.add.at(edge, start[exact], 1)
        np.add.at(edge, end[exact], -1)
        pair = np.stack([np.searchsorted(doc_ends, start, side="right"), items[phrase]])
        owned["exact"].append(np.unique(pair[:, exact], axis=1))
        owned["near"].append(np.unique(pair, axis=1))
    pairs = {kind: np.unique(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=1) for kind, found in owned.items()}
    docs = np.unique(np.concatenate([pairs["exact"][0], pairs["near"][0]]))
    if not len(docs):
        return
    covered = np.cumsum(edge[:-1]) > 0
    change = np.diff(np.concatenate([[0], covered.view(np.int8), [0]]))
    begins = np.concatenate([[0], doc_ends])
    inner = doc_ends[(doc_ends > 0) & (doc_ends < len(covered))]
    inner = inner[covered[inner] & covered[inner - 1]]  # a span ends with its document
    starts, ends = np.union1d(np.flatnonzero(change == 1), inner), np.union1d(np.flatnonzero(change == -1), inner)
    hit = sums_between(covered, begins)
    of_doc = lambda kind, d: pairs[kind][1][np.searchsorted(pairs[kind][0], d) : np.searchsorted(pairs[kind][0], d, side="right")]
    spans = [slice(*np.searchsorted(starts, [begins[d], begins[d + 1]])) for d in docs]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([name.as_py()] * len(docs)), pa.array(docs.astype(np.int32)), pa.array(hit[docs]),
            *(pa.array([of_doc(kind, d) for d in docs], pa.list_(pa.int64())) for kind in ("exact", "near")),
            *(pa.array([(side[s] - begins[d]).astype(np.int32) for d, s in zip(docs, spans, strict=True)], pa.list_(pa.int32())) for side in (starts, ends)),
        ],
        ["segment", "place", "n_hit", "item_ids", "near_item_ids", "starts", "ends"],
    )


def find_phrases(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10, slack: int = 0) -> DataFrame:
    """``doc_id, n_words, hits, item_ids, near_item_ids`` for every indexed document.

    ``hits`` holds the word spans (``start`` from 0, ``end`` exclusive) covered
    by occurrences of the items' windows of ``window`` words, ``item_ids`` the
    items with such an occurrence, and ``near_item_ids`` those with a window
    whose words all stand within ``slack`` places of where they belong, exact
    occurrences included. A
    document without matches has empty lists. Items without an id or words are
    ignored; repeated items count once. Items are searched in blocks, so their
    number isn't bounded by the driver's memory.
    """
    spark = index.sparkSession
    found = spark.createDataFrame([], _MATCH)
    for phrases in phrase_blocks(items, id_col, text_col, window):
        found = found.union(index.select("segment", "doc_words", "terms", "term_counts", "positions").mapInArrow(lambda rows, p=phrases: _search(rows, p, slack), _MATCH))
    merged = stored(found, "matches").groupBy("segment", "place").agg(
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_item_ids")))).alias("near_item_ids"),
    )
    docs = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("place", "doc")).select("segment", "place", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.doc_words").cast("long").alias("n_words"))
    none = lambda name: F.coalesce(F.col(name), F.array().cast(merged.schema[name].dataType)).alias(name)
    return docs.join(merged, ["segment", "place"], "left").select("doc_id", "n_words", none("hits"), none("item_ids"), none("near_item_ids"))


def covered_words(hits: Column | str) -> Column:
    """Number of words inside at least one of the sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("upto"))
    step = lambda state, hit: F.struct((state.total + F.greatest(F.lit(0), hit.end - F.greatest(hit.start, state.upto))).alias("total"), F.greatest(state.upto, hit.end).alias("upto"))
    return F.aggregate(hits, start, step, lambda state: state.total)


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat 10-word windows of benchmark items, and of which items.

    ``near_items`` also lists items with a window whose words stand up to one place off.
    """
    index = index_documents(read_input(spark, data_dir, "documents"))
    found = find_phrases(index, read_input(spark, data_dir, "benchmark"), window=10, slack=1)
    names = lambda ids: F.array_join(F.array_sort(F.transform(ids, lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", covered_words("hits").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names("item_ids"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), names("near_item_ids").alias("near_items"),
    )
