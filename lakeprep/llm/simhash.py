"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Equal fingerprints are first reduced to one entry. Entries that may lie within
the allowed distance are brought together by a shared part of their bits (of
``distance + 1`` parts, one at least must agree). Within such a bucket the
entries are sorted by Gray rank, so that neighbours share long bit patterns. An
upper node of the index holds the bits that all entries below it share; a
search adds up the differences on the way down and leaves a whole group as soon
as they exceed the distance, or accepts it whole when its free bits can't.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakeprep.llm.common import stored, text_bytes, word_blocks
from lakeprep.llm.components import smallest_reachable
from lakeprep.sources.tables import read_input

_SHINGLE_HASH = partial(xxhash.xxh64_intdigest, seed=42)
_ALL_BITS = (1 << 64) - 1
_FANOUT_BITS = 3
_SEARCH_ROWS = 1 << 13
_INDEX_ROWS = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text.lower()):
        words = tail + words
        count = max(0, len(words) - shingle_words + 1)
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        hashes = np.fromiter(map(_SHINGLE_HASH, shingles), np.uint64, count)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += count
        tail = words[count:]
    if not total:
        return _SHINGLE_HASH(b" ".join(tail)) if tail else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column | str, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer; NULL counts as empty."""

    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((fingerprint(t, shingle_words) for t in text_bytes(texts)), np.uint64, len(texts)).view(np.int64))

    return of(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def _levels(group: np.ndarray, prints: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The index from the entries up to one root per group; both inputs are in index order."""
    n = len(prints)
    new_group = np.concatenate([[True], group[1:] != group[:-1]])
    roots = np.flatnonzero(new_group)
    place = np.arange(n) - np.repeat(roots, np.diff(np.append(roots, n)))
    levels = [{"first": np.arange(n), "pattern": prints, "shared": np.full(n, _ALL_BITS, np.uint64)}]
    while len(levels[-1]["first"]) > len(roots):
        block = place >> (_FANOUT_BITS * len(levels))
        first = np.flatnonzero(new_group | np.concatenate([[True], block[1:] != block[:-1]]))
        every, some = np.bitwise_and.reduceat(prints, first), np.bitwise_or.reduceat(prints, first)
        child = np.searchsorted(levels[-1]["first"], first)
        levels.append({"first": first, "pattern": every, "shared": ~(every ^ some), "child": child, "children": np.diff(np.append(child, len(levels[-1]["first"])))})
    return levels


def linked_entries(group: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of entries that connect all entries of a group within ``distance`` bits of each other.

    ``group`` is sorted, and ``prints`` by Gray rank within it. A node whose
    entries all lie within the distance is linked through its first entry
    instead of by every pair.
    """
    levels = _levels(group, prints)
    root = np.searchsorted(levels[-1]["first"], np.arange(len(prints)), side="right") - 1
    for start in range(0, len(prints), _SEARCH_ROWS):
        entry = np.arange(start, min(start + _SEARCH_ROWS, len(prints)))
        node, spent, above = root[entry], np.zeros(len(entry), np.int64), np.zeros(len(entry), np.uint64)
        for level in reversed(levels):
            own = level["shared"][node] & ~above
            spent = spent + np.bitwise_count((prints[entry] ^ level["pattern"][node]) & own)
            free = 64 - np.bitwise_count(level["shared"][node]).astype(np.int64)
            whole = spent + free <= distance
            yield entry[whole], level["first"][node[whole]]
            inner = (spent <= distance) & ~whole
            if "child" not in level or not inner.any():
                break
            node, entry, spent = node[inner], entry[inner], spent[inner]
            many = level["children"][node]
            begin = np.repeat(np.cumsum(many) - many, many)
            above = np.repeat(level["shared"][node], many)
            entry, spent = np.repeat(entry, many), np.repeat(spent, many)
            node = np.repeat(level["child"][node], many) + np.arange(len(begin)) - begin


def _forest(ids: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each entry to the smallest id of its component."""
    label = np.unique(ids, return_inverse=True)[1]
    names, label = np.unique(ids), np.asarray(label).reshape(-1)
    root = np.arange(len(names))
    for a, b in pairs:
        a, b = label[a], label[b]
        while (open_ := root[a] != root[b]).any():
            a, b = a[open_], b[open_]
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(names)))
    return names[moved], names[root[moved]]


def _search_buckets(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of one partition, whose rows come bucket by bucket."""

    def links(rows: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.concatenate([[False], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]))
        order = np.lexsort((gray_rank(rows[:, 2].view(np.uint64)), group))
        rows, group = rows[order], group[order]
        found = _forest(rows[:, 3], linked_entries(group, np.ascontiguousarray(rows[:, 2]).view(np.uint64), distance))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "linked"])

    held = np.zeros((0, 4), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
        if len(held) >= _INDEX_ROWS:
            last = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield links(held[:cut])
                held = held[cut:]
    if len(held):
        yield links(held)


def _narrower(mask: int, parts: int) -> list[int]:
    """``mask`` widened by each of ``parts`` runs of its free bits."""
    free = [bit for bit in range(63, -1, -1) if not mask >> bit & 1]
    return [mask | sum(1 << int(bit) for bit in run) for run in np.array_split(free, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _buckets(prints: DataFrame, distance: int, most: int) -> DataFrame:
    """``mask, pattern, print, node``: entries within ``distance`` bits share a bucket (mask, pattern).

    A bucket with more than ``most`` entries is divided by its remaining bits
    in the same way, so that no bucket grows with the data: its entries differ,
    and each division leaves fewer bits in which they can.
    """
    masks, waiting, done = [0], prints.withColumn("mask", F.lit(0).cast("long")), None
    while True:
        narrower = {mask: _narrower(mask, distance + 1) for mask in masks}
        choices = F.create_map(*(x for mask, more in narrower.items() for x in (F.lit(_signed(mask)).cast("long"), F.array(*(F.lit(_signed(m)).cast("long") for m in more)))))
        keyed = waiting.select(F.explode(choices[F.col("mask")]).alias("mask"), "print", "node")
        keyed = keyed.select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("pattern"), "print", "node")
        crowded = stored(keyed.groupBy("mask", "pattern").count().filter(F.col("count") > most).drop("count"), "buckets")
        if crowded.isEmpty() or min(m.bit_count() for m in masks) >= 49:  # 15 free bits leave 32,768 prints at most
            return keyed if done is None else done.unionByName(keyed)
        fine = keyed.join(crowded, ["mask", "pattern"], "left_anti")
        done = fine if done is None else done.unionByName(fine)
        waiting = stored(keyed.join(crowded, ["mask", "pattern"], "left_semi"), "buckets")
        masks = [m for more in narrower.values() for m in more]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 3, bucket_rows: int = 1 << 15) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links, a document's own
    included. Texts that are NULL, empty or blank have fingerprint 0 and are
    linked like others. Repeated rows are kept. A row without an id joins its
    component but can't name it. Other columns are ignored.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    classes = stored(marked.groupBy("print").agg(F.min("id").alias("node")), "fingerprints")
    buckets = _buckets(classes.filter("node IS NOT NULL"), distance, bucket_rows).repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
    links = buckets.mapInArrow(partial(_search_buckets, distance=distance), "node long, linked long")
    named = classes.join(smallest_reachable(links), "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document, for 3-word shingles and 3 bits."""
    found = near_duplicates(read_input(spark, data_dir, "documents"), shingle_words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
