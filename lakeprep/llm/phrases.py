"""Phrases whose words stand together far more often than chance would have it.

The words of every language are dealt into shards. Each shard gets an FM-index
over word ids: its suffixes are sorted by their first words, and the word before
each suffix (the Burrows-Wheeler transform) is stored. From it follows where the
suffix that starts one word later stands, so the interval of a phrase can be
extended by a word at either end. Phrases are counted in four passes: words,
pairs of frequent words, triples of frequent pairs, then the phrases of two to
five words all of whose parts seen so far are frequent.

Most pairs and triples are rare, so the second and third pass only count places
that phrases are hashed to, and send them packed in ranges of places. What is
frequent goes back to the shards as a bitmap of fixed size. Both may let a rare
phrase through but never hide a frequent one, since no phrase can be frequent
unless the shorter ones in it are. The last pass counts the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.llm.common import LARGE_ROWS, stored, utf8
from lakeprep.sources.tables import read_input

MOST_WORDS = 5
_SHARD_WORDS = 1 << 20
_TEXT_BYTES = 1 << 20
_GAP, _BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _GAP
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INDEX = "lang string, bwt binary, words array<string>, counts array<int>"
_PLACES = "range int, places binary, counts binary"
_PHRASES = "range int, lang string, phrases array<string>, counts array<int>"
#: Places in a range, and words of the corpus for which there is one range more, so that most places stay empty.
_RANGE = 1 << 24
_RANGE_WORDS = 1 << 22
_LEAST_RANGES = 8
#: Remainders by this prime are places in the bitmap (4 MB).
_BITS = 33_554_393
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and for each whether a new piece begins with it."""
    raw, offsets = utf8(texts)
    kind = _KINDS[raw]
    inside = kind == 0
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[heads] = inside[heads]
    begins = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    lengths = np.flatnonzero(last) + 1 - begins
    pieces = np.searchsorted(np.flatnonzero(kind == _BREAK), begins) + np.searchsorted(heads, begins, side="right")
    column = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)])), pa.py_buffer(_LOWER[raw[inside]]))
    return column, np.concatenate([[True], pieces[1:] != pieces[:-1]])[: len(begins)]


def _index(words: pa.ChunkedArray, new_piece: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The transform of a shard, its distinct words and their counts.

    Id 0 stands between pieces. Suffixes are sorted by their first eight words.
    """
    encoded = words.combine_chunks().dictionary_encode()
    ids = encoded.indices.to_numpy() + np.int32(1)
    text = np.append(np.insert(ids, np.flatnonzero(new_piece), 0), np.int32(0))
    rank = text
    for step in (1, 2, 4):
        key = rank.astype(np.int64) * (int(rank.max()) + 1)
        key[:-step] += rank[step:]
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty_like(text)
        rank[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]), dtype=np.int32)
    counts = np.bincount(text, minlength=len(encoded.dictionary) + 1)
    return text[order - 1], encoded.dictionary, counts[1:].astype(np.int32)


def _packed(bwt: np.ndarray) -> bytes:
    """Compressed word ids. First come the lowest bytes of all, then the next ones, which are mostly equal."""
    return pa.compress(np.ascontiguousarray(bwt.view(np.uint8).reshape(-1, 4).T), codec="zstd", asbytes=True)


def _unpacked(data: pa.Buffer) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as stream:
        return np.ascontiguousarray(np.frombuffer(stream.read(), np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``_TEXT_BYTES``, so that neither the arrays of a step nor a shard grow with the batch."""
    _, offsets = utf8(texts)
    cuts = np.flatnonzero(np.diff(offsets[:-1] // _TEXT_BYTES)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True):
        yield texts.slice(start, end - start)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the words of each language in shards of about ``_SHARD_WORDS``."""
    held: dict[str, list] = {}

    def index(lang: str) -> pa.RecordBatch:
        words, new_piece = zip(*held.pop(lang), strict=True)
        bwt, names, counts = _index(pa.chunked_array(words), np.concatenate(new_piece))
        row = [pa.array([lang]), pa.array([_packed(bwt)]), *(pa.ListArray.from_arrays([0, len(x)], x) for x in (names.cast(pa.string()), pa.array(counts)))]
        return pa.RecordBatch.from_arrays(row, ["lang", "bwt", "words", "counts"])

    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            for texts in _slices(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                words, new_piece = _words(texts)
                if len(words):
                    held.setdefault(lang, []).append((words, new_piece))
                if sum(len(w) for w, _ in held.get(lang, [])) >= _SHARD_WORDS:
                    yield index(lang)
    for lang in list(held):
        yield index(lang)


def _marked(places: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the bitmap has the bits of these places."""
    at = places % _BITS
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _placed(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The place of each hash: its range, then the place within."""
    return ((hashes >> np.uint64(32)) % np.uint64(ranges) * np.uint64(_RANGE) + hashes % np.uint64(_RANGE)).astype(np.int64)


def _heads(*sorted_by: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    changed = np.any([x[1:] != x[:-1] for x in sorted_by], axis=0)
    return np.flatnonzero(np.concatenate([[True], changed])[: len(sorted_by[0])])


def _found(shard: pa.RecordBatch, frequent: list[np.ndarray], ranges: int, most: int) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """Phrases of two words, three and so on in a shard: the places, word numbers and counts of each length.

    ``frequent`` has the bitmaps of words, pairs and so on; all parts of a phrase, and itself, are in them.
    """
    bwt = _unpacked(shard.column("bwt")[0].as_buffer())
    counts = shard.column("counts")[0].values.to_numpy()
    after = np.argsort(bwt, kind="stable").astype(np.int32)
    gaps = len(bwt) - int(counts.sum())
    word = np.concatenate([np.full(gaps, -1, np.int32), np.repeat(np.arange(len(counts), dtype=np.int32), counts)])
    keys = shard.column("keys")[0].values.to_numpy()
    whole = _marked(keys, frequent[0])[word]
    whole[:gaps] = False
    first = hashes = keys.view(np.uint64)[word]
    for length in range(2, most + 1):
        whole &= whole[after]
        hashes = hashes[after] * _MIX + first
        if length <= len(frequent):
            rows = np.flatnonzero(whole)
            whole[rows] = _marked(_placed(hashes[rows], ranges), frequent[length - 1])
        rows = at = np.flatnonzero(whole)
        words = [word[at]]
        for _ in range(length - 1):
            at = after[at]
            words.append(word[at])
        heads = _heads(*words)
        yield _placed(hashes[rows[heads]], ranges), [w[heads] for w in words], np.diff(np.append(heads, len(rows))).astype(np.int32)


def _by_range(places: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """The ranges that sorted places lie in, each with its part of them."""
    cuts = np.searchsorted(places, np.arange(ranges + 1) * _RANGE)
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield k, slice(cuts[k], cuts[k + 1])


def _counted_places(shard: pa.RecordBatch, frequent: list[np.ndarray], ranges: int) -> pa.RecordBatch:
    """How often phrases one word longer than the known ones fall on each place, packed by range."""
    *_, (places, _, n) = _found(shard, frequent, ranges, len(frequent) + 1)
    order = np.argsort(places)
    places = places[order]
    heads = _heads(places)
    n = np.add.reduceat(n[order], heads, dtype=np.int32) if len(heads) else n
    places = places[heads]
    rows = [(k, _packed(np.diff(places[part], prepend=k * _RANGE).astype(np.int32)), _packed(n[part])) for k, part in _by_range(places, ranges)]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["range", "places", "counts"])


def _counted_phrases(shard: pa.RecordBatch, frequent: list[np.ndarray], ranges: int) -> pa.RecordBatch:
    """The phrases of a shard whose known parts are frequent, with their counts, in lists by range."""
    names = shard.column("words")[0].values
    found = [(places, pc.binary_join_element_wise(*(names.take(pa.array(w)) for w in words), " "), n) for places, words, n in _found(shard, frequent, ranges, MOST_WORDS)]
    places, phrases, n = np.concatenate([f[0] for f in found]), pa.concat_arrays([f[1] for f in found]), np.concatenate([f[2] for f in found])
    order = np.argsort(places)
    parts = list(_by_range(places[order], ranges))
    ends = pa.array([0, *(part.stop for _, part in parts)], pa.int32())
    lists = [pa.ListArray.from_arrays(ends, x) for x in (phrases.take(pa.array(order)), pa.array(n[order]))]
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array([shard.column("lang")[0].as_py()] * len(parts), pa.string()), *lists], ["range", "lang", "phrases", "counts"])


def _bitmap(places: DataFrame) -> np.ndarray:
    """A bitmap with the bits of the column ``place`` set, joined from blocks of 4 KB."""
    place = F.pmod("place", F.lit(_BITS)) + 1
    blocks = places.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((_BITS // (1 << 15) + 1, 1 << 12), np.uint8)
    for block, part in blocks.toLocalIterator():
        bits[block - 1] = np.frombuffer(bytes(part), np.uint8)
    return bits.ravel()


def _frequent_places(blocks: DataFrame, least: int) -> DataFrame:
    """The places that phrases fall on ``least`` times or more."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_RANGE, np.int32)
        for batch in batches:
            k = batch.column("range")[0].as_py()
            for places, n in zip(batch.column("places"), batch.column("counts"), strict=True):
                at = np.cumsum(_unpacked(places.as_buffer()))
                totals[at] = np.minimum(totals[at] + _unpacked(n.as_buffer()), least)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(totals >= least) + k * _RANGE)], ["place"])

    return blocks.groupBy("range").applyInArrow(summed, "place long")


def _frequent_listed(blocks: DataFrame, least: int) -> DataFrame:
    """The listed phrases that occur ``least`` times or more: ``lang, phrase, total``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "total": pa.array([], pa.int64())})
        for batch in batches:
            langs = batch.column("lang").take(pc.list_parent_indices(batch.column("phrases")))
            more = pa.table({"lang": langs, "phrase": batch.column("phrases").flatten(), "total": batch.column("counts").flatten().cast(pa.int64())})
            totals = pa.concat_tables([totals, more]).group_by(["lang", "phrase"]).aggregate([("total", "sum")]).rename_columns(totals.column_names)
        yield from totals.filter(pc.greater_equal(totals["total"], least)).to_batches()

    return blocks.groupBy("range").applyInArrow(summed, "lang string, phrase string, total long")


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to five words that occur ``least`` times: ``lang, words, total``; and ``lang, n``, the words per language."""
    index = stored(texts.mapInArrow(_shards, _INDEX), "index", {**LARGE_ROWS, "compression": "zstd"})
    each = index.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("lang", F.col("w.words").alias("name"), F.col("w.counts").alias("n"))
    words = stored(each.groupBy("lang", "name").agg(F.sum("n").alias("total")).filter(F.col("total") >= least), "words")
    in_shard = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = stored(index.groupBy("lang").agg(F.sum(in_shard).alias("n")), "sizes")
    ranges = _LEAST_RANGES + (sizes.agg(F.sum("n")).first()[0] or 0) // _RANGE_WORDS
    keyed = index.withColumn("keys", F.transform("words", lambda name: F.xxhash64("lang", name)))

    def counted(step, columns: list[str], schema: str) -> DataFrame:
        known = list(frequent)
        return keyed.select(*columns).mapInArrow(lambda batches: (step(b.slice(k, 1), known, ranges) for b in batches for k in range(b.num_rows)), schema)

    frequent = [_bitmap(words.select(F.xxhash64("lang", "name").alias("place")))]
    for label in ("pairs", "triples"):
        frequent.append(_bitmap(stored(_frequent_places(counted(_counted_places, ["bwt", "counts", "keys"], _PLACES), least), label)))
    longer = _frequent_listed(counted(_counted_phrases, ["lang", "bwt", "words", "counts", "keys"], _PHRASES), least)
    every = words.select("lang", F.array("name").alias("words"), "total").union(longer.select("lang", F.split("phrase", " ").alias("words"), "total"))
    return stored(every, "phrases"), sizes


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 a n / (l r)) in whole numbers of up to 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (wide(a) * wide(n)), wide(left) * wide(right))


def collocations(documents: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often a phrase of two to five words occurs within pieces between
    punctuation marks and line ends, ``l`` and ``r`` how often its two parts do
    at its weakest cut, and ``n`` the number of words of the language. A phrase
    that always stands within one longer phrase is left out. NULL texts are
    empty, a NULL language is ``und``, repeated rows count each, and an empty
    table has no phrases.
    """
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    phrases, sizes = frequent_phrases(texts, least)
    long = F.size("words")
    cuts = phrases.filter(long > 1).select("lang", "words", F.col("total").alias("a"), F.explode(F.sequence(F.lit(1), long - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.slice("words", F.lit(1), F.col("k")), "tail": F.slice("words", F.col("k") + 1, long)})
    part = lambda words, count: phrases.select("lang", F.col("words").alias(words), F.col("total").alias(count))
    cuts = stored(cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]), "cuts")
    inner = cuts.filter((F.col("k") == long - 1) & (F.col("l") == F.col("a"))).select("lang", F.col("head").alias("words"))
    inner = inner.union(cuts.filter("k = 1 AND r = a").select("lang", F.col("tail").alias("words")))
    scored = cuts.join(sizes, "lang").withColumn("score", _score(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    weakest = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = weakest.join(inner.distinct(), ["lang", "words"], "left_anti").select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(read_input(spark, data_dir, "documents"))
