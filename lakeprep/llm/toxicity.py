"""Toxic documents by subword bags: character n-gram vectors averaged into a linear softmax.

The n-gram vectors and the output layer are learned together. A misspelt or
inflected insult shares most n-grams with the known form and scores like it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakeprep.llm.common import utf8
from lakeprep.llm.training import Adam, held_out, labelled_sample
from lakeprep.sources.tables import read_input

_BUCKET_BITS = 16
_SIZES = (3, 4, 5)
_DIMENSIONS = 4
_DOCS_AT_ONCE = 64
_BYTES_AT_ONCE = 1 << 20
#: Lower-cases A-Z and makes every ASCII character but letters and digits a word boundary (space).
_FOLD = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower()], np.uint32)


def ngrams(raw: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size the places where one starts, and their buckets.

    N-grams stay within a word, with the boundary on either side as a character.
    """
    text = _FOLD[raw]
    space = text == 32
    code, valid, found = text + np.uint32(1), np.ones(len(text), bool), []
    for size in range(2, _SIZES[-1] + 1):
        n = len(text) - size + 1
        if n <= 0:
            break
        if size > 2:
            valid = valid[:n] & ~space[size - 2 : size - 2 + n]
        code = code[:n] * np.uint32(16777619) ^ text[size - 1 : size - 1 + n]
        if size in _SIZES:
            at = np.flatnonzero(valid[:n])
            found.append((at, (code[at] * np.uint32(2654435769)) >> np.uint32(32 - _BUCKET_BITS)))
    return found


def _bags(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every n-gram; none crosses from one document to the next."""
    docs, buckets = [], []
    for size, (at, bucket) in zip(_SIZES, ngrams(raw), strict=False):
        doc = np.searchsorted(offsets, at, side="right") - 1
        inside = at + size <= offsets[doc + 1]
        docs.append(doc[inside])
        buckets.append(bucket[inside])
    none = [np.zeros(0, np.int64)]
    return np.concatenate(none + buckets).astype(np.int64), np.concatenate(none + docs)


def _shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct buckets of each text, their share of its n-grams, and where each text's begin."""
    buckets, shares, first = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)], [0]
    for start in range(0, len(texts), _DOCS_AT_ONCE):
        part = texts.slice(start, _DOCS_AT_ONCE)
        bucket, doc = _bags(*utf8(part))
        many = np.bincount(doc, minlength=len(part))
        pair, count = np.unique(doc << _BUCKET_BITS | bucket, return_counts=True)
        doc = pair >> _BUCKET_BITS
        buckets.append((pair & (1 << _BUCKET_BITS) - 1).astype(np.int32))
        shares.append((count / many[doc]).astype(np.float32))
        first.extend(first[-1] + np.cumsum(np.bincount(doc, minlength=len(part))))
    return np.concatenate(buckets), np.concatenate(shares), np.array(first)


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 800, seed: int = 0) -> tuple[np.ndarray, float]:
    """Each bucket's pull towards label 1, and the bias, from jointly trained vectors and softmax.

    The softmax of averaged vectors is linear in them, so after training a
    single number per bucket gives the same scores. Without documents every text
    scores 0.5.
    """
    random = np.random.default_rng(seed)
    w = {
        "vectors": random.uniform(-0.1, 0.1, (_DIMENSIONS, 1 << _BUCKET_BITS)).astype(np.float32),
        "output": random.uniform(-1, 1, (_DIMENSIONS, 2)).astype(np.float32), "bias": np.zeros(2, np.float32),
    }
    if not len(labels):
        return np.zeros(1 << _BUCKET_BITS, np.float32), 0.0
    adam, (buckets, shares, first) = Adam(w, 0.02), _shares(texts)
    for _ in range(steps):
        docs = random.choice(len(labels), min(_DOCS_AT_ONCE, len(labels)), replace=False)
        many = first[docs + 1] - first[docs]
        rows = np.repeat(first[docs] - np.cumsum(many) + many, many) + np.arange(many.sum())
        doc, bucket, share = np.repeat(np.arange(len(docs)), many), buckets[rows], shares[rows]
        mean = np.stack([np.bincount(doc, share * vector[bucket], len(docs)) for vector in w["vectors"]], axis=1)
        logits = mean @ w["output"] + w["bias"]
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(docs)), labels[docs].astype(int)] -= 1
        error /= len(docs)
        vectors = np.stack([np.bincount(bucket, share * column[doc], 1 << _BUCKET_BITS) for column in (error @ w["output"].T).T])
        adam.update({"vectors": vectors.astype(np.float32), "output": mean.T @ error, "bias": error.sum(axis=0)})
    towards = w["output"][:, 1] - w["output"][:, 0]
    return towards @ w["vectors"], float(w["bias"][1] - w["bias"][0])


def toxicity_score(text: Column | str, pull: np.ndarray, bias: float) -> Column:
    """Score of whole texts from 0 to 1, higher where label 1 is likelier; NULL counts as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        raw, offsets = utf8(texts)
        total, many = np.zeros(len(texts)), np.zeros(len(texts))
        for start in range(0, len(raw), _BYTES_AT_ONCE):
            end = min(start + _BYTES_AT_ONCE, len(raw))
            part = raw[start : end + _SIZES[-1] - 1]
            first = np.searchsorted(offsets, start, side="right") - 1
            last = np.searchsorted(offsets, end, side="left")
            for size, (at, bucket) in zip(_SIZES, ngrams(part), strict=False):
                value = np.zeros(len(part) + 1, np.float32)
                value[at] = pull[bucket]
                there = np.zeros(len(part) + 1, bool)
                there[at] = True
                spans = np.clip(np.stack([offsets[first:last], offsets[first + 1 : last + 1] - size + 1]) - start, 0, end - start)
                spans[1] = np.maximum(spans[0], spans[1])
                for sums, values in ((total, value), (many, there)):
                    upto = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
                    sums[first:last] += upto[spans[1]] - upto[spans[0]]
        return pa.array(1 / (1 + np.exp(-np.clip(total / np.maximum(many, 1) + bias, -30, 30))))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str, most_docs: int = 8000, most_bytes: int = 1 << 14) -> DataFrame:
    """Toxicity score of every document; those from 0.3 on are predicted to be toxic.

    The model is fitted on at most ``most_docs`` labelled documents of up to
    ``most_bytes`` outside the held-out fold.
    """
    docs = read_input(spark, data_dir, "documents")
    pull, bias = fit(*labelled_sample(docs, read_input(spark, data_dir, "labels"), "toxic", ~held_out("doc_id", 4, 2), most_docs, most_bytes))
    scored = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), toxicity_score("text", pull, bias).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
