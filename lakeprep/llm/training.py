"""What the text classifiers share: a bounded labelled sample and the Adam update."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, eligible: Column, most_docs: int, most_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``most_docs`` documents, chosen by a hash of their id.

    Only labelled rows that meet ``eligible`` (a condition on the id) and texts
    of up to ``most_bytes`` take part. The rows come in id order, so that a fit
    can be repeated.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & eligible).groupBy(id_col).agg(F.max(label).alias("label"))
    chosen = usable.orderBy(F.xxhash64(id_col), id_col).limit(most_docs)
    texts = docs.select(id_col, F.col(text_col).alias("text")).filter(F.octet_length("text") <= most_bytes)
    rows = texts.join(F.broadcast(chosen), id_col).toArrow().sort_by([(id_col, "ascending"), ("text", "ascending")])
    return rows.column("text").combine_chunks(), rows.column("label").to_numpy().astype(np.float32)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether the row's fold, by a checksum of its id, is the one kept from training."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


class Adam:
    """Adam over a dictionary of arrays, which it updates in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for name, gradient in gradients.items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            self.weights[name] -= (scale * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
