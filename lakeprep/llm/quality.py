"""Document quality by attention over passages (multiple-instance learning).

A document is a bag of passages and only the bag has a label. Every passage is
encoded from its character pairs and repeated words. A gated attention learns
how much each passage says about the document, and the weighted mean of the
encodings is scored. A document that is junk in one part is found by that part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakeprep.llm.common import utf8
from lakeprep.llm.training import Adam, held_out, labelled_sample, sigmoid
from lakeprep.sources.tables import read_input

PASSAGE_BYTES = 1024
_PAIRS = 1024
_FEATURES = _PAIRS + 2
_HIDDEN, _GATE = 32, 16
_PASSAGES_AT_ONCE = 256
_DOCS_AT_ONCE = 64

#: Bytes by kind: each lower-case letter and punctuation mark by itself, then capitals, digits, spaces, line ends, the rest.
_SINGLE = b"abcdefghijklmnopqrstuvwxyz!\"#$%&'()*+,-./:;<=>?@[]_{|}~"
_KIND = np.full(256, 63, np.int64)
_KIND[list(_SINGLE)] = np.arange(1, len(_SINGLE) + 1)
_KIND[65:91], _KIND[48:58], _KIND[[32, 9]], _KIND[[10, 13]] = 59, 60, 61, 62
_SPACES = np.isin(np.arange(256), list(b" \t\n\r"))
_WORD_CODES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)


def passage_features(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Features of passages that follow each other in ``raw``: frequencies of character pairs, share of repeated words, length."""
    base, sizes = starts[0], ends - starts
    text = raw[base : ends[-1]]
    row = np.repeat(np.arange(len(starts)), sizes)
    kind = _KIND[text]
    after = np.concatenate([kind[1:], [0]])
    after[(ends - base)[sizes > 0] - 1] = 0
    pair = ((kind << 6 | after) * 2654435761 & 0xFFFFFFFF) >> 22
    counts = np.bincount(row * _PAIRS + pair, minlength=len(starts) * _PAIRS).reshape(-1, _PAIRS)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_WORD_CODES[text])])
    inside = ~_SPACES[text]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
    first, last = edges[::2], edges[1::2]
    code = total[last] - total[first]
    owner = row[first]
    again = np.concatenate([[False], (code[1:] == code[:-1]) & (owner[1:] == owner[:-1])])
    words = np.bincount(owner, minlength=len(starts))
    out = np.empty((len(starts), _FEATURES), np.float32)
    out[:, :_PAIRS] = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
    out[:, _PAIRS] = np.sqrt(np.bincount(owner[again], minlength=len(starts)) / np.maximum(words, 1))
    out[:, _PAIRS + 1] = np.log1p(sizes) / np.log1p(PASSAGE_BYTES)
    return out


def passages(texts: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Features of all passages of whole texts, block by block, and each text's first passage.

    An empty text is one empty passage.
    """
    raw, offsets = utf8(texts)
    many = np.maximum(1, -(-np.diff(offsets) // PASSAGE_BYTES))
    first = np.cumsum(many) - many
    starts = np.repeat(offsets[:-1], many) + (np.arange(many.sum()) - np.repeat(first, many)) * PASSAGE_BYTES
    ends = np.minimum(starts + PASSAGE_BYTES, np.repeat(offsets[1:], many))
    blocks = (passage_features(raw, starts[k : k + _PASSAGES_AT_ONCE], ends[k : k + _PASSAGES_AT_ONCE]) for k in range(0, len(starts), _PASSAGES_AT_ONCE))
    return blocks, first


def _forward(w: dict[str, np.ndarray], encoded: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Attention and score of each bag; ``first`` has the place of its first passage."""
    bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(encoded))))
    content, gate = np.tanh(encoded @ w["content"]), sigmoid(encoded @ w["gate"])
    weight = (content * gate) @ w["attention"]
    weight = np.exp(weight - np.maximum.reduceat(weight, first)[bag])
    weight /= np.add.reduceat(weight, first)[bag]
    mean = np.add.reduceat(weight[:, None] * encoded, first, axis=0)
    return {"bag": bag, "content": content, "gate": gate, "weight": weight, "mean": mean, "score": sigmoid(mean @ w["output"] + w["bias"][0])}


def _gradients(w: dict[str, np.ndarray], features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    encoded = np.tanh(features @ w["encoder"] + w["shift"])
    f = _forward(w, encoded, first)
    error = (f["score"] - labels) / len(labels)
    of_mean = (error[:, None] * w["output"])[f["bag"]]
    of_weight = (encoded * of_mean).sum(axis=1)
    of_weight = f["weight"] * (of_weight - np.add.reduceat(f["weight"] * of_weight, first)[f["bag"]])
    of_both = of_weight[:, None] * w["attention"]
    of_content = of_both * f["gate"] * (1 - f["content"] ** 2)
    of_gate = of_both * f["content"] * f["gate"] * (1 - f["gate"])
    of_encoded = f["weight"][:, None] * of_mean + of_content @ w["content"].T + of_gate @ w["gate"].T
    before = of_encoded * (1 - encoded**2)
    return {
        "encoder": features.T @ before, "shift": before.sum(axis=0), "content": encoded.T @ of_content, "gate": encoded.T @ of_gate,
        "attention": (f["content"] * f["gate"]).T @ of_weight, "output": f["mean"].T @ error, "bias": error.sum(keepdims=True),
    }


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 2000, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights learned from document labels. Without documents every text scores 0.5."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    w = {"encoder": draw(_FEATURES, _HIDDEN) * 4, "shift": np.zeros(_HIDDEN, np.float32), "content": draw(_HIDDEN, _GATE), "gate": draw(_HIDDEN, _GATE), "attention": draw(_GATE), "output": np.zeros(_HIDDEN, np.float32), "bias": np.zeros(1, np.float32)}
    if not len(labels):
        return w
    blocks, first = passages(texts)
    features, ends = np.concatenate(list(blocks)), np.append(first, 0)
    ends[-1] = len(features)
    adam = Adam(w, 0.002)
    for _ in range(steps):
        docs = random.choice(len(labels), min(_DOCS_AT_ONCE, len(labels)), replace=False)
        many = ends[docs + 1] - ends[docs]
        start = np.cumsum(many) - many
        rows = np.repeat(ends[docs] - start, many) + np.arange(many.sum())
        adam.update(_gradients(w, features[rows], start, labels[docs]))
    return w


def quality_score(text: Column | str, weights: dict[str, np.ndarray]) -> Column:
    """Score of whole texts from 0 to 1, higher where label 1 is likelier; NULL counts as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        blocks, first = passages(texts)
        encoded = np.concatenate([np.tanh(block @ weights["encoder"] + weights["shift"]) for block in blocks])
        return pa.array(_forward(weights, encoded, first)["score"].astype(np.float64))

    return score(text)


def fitted_quality_score(docs: DataFrame, labels: DataFrame, text: Column | str = "text", most_docs: int = 8000, most_bytes: int = 1 << 15) -> Column:
    """A score column for ``text``, fitted on at most ``most_docs`` labelled documents outside the held-out fold."""
    return quality_score(text, fit(*labelled_sample(docs, labels, "quality", ~held_out("doc_id", 5, 0), most_docs, most_bytes)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; those from 0.3 on are predicted to be good."""
    docs = read_input(spark, data_dir, "documents")
    score = fitted_quality_score(docs, read_input(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
