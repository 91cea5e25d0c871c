"""Recursive character chunking of document texts.

A document is split at the coarsest natural boundary it contains (blank line,
line break, space, then single characters). Pieces are packed into chunks of at
most ``size`` characters; a piece too long to fit is split again with the finer
boundaries only. When a chunk closes, the next one starts with the longest run
of its final pieces that totals at most ``overlap`` characters and still leaves
room for the next piece. Chunks are stripped of white space, empty ones are
dropped, and the rest are numbered 0, 1, 2... per document.

Chunking is sequential inside one document, so it runs as a small Python
helper in an Arrow-batched UDF; Spark distributes the documents across tasks.
"""

from __future__ import annotations

import sys
from collections import deque

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Boundaries tried in order, coarsest first; "" cuts between characters.
SEPARATORS = ("\n\n", "\n", " ", "")
DEFAULT_SIZE = 500
DEFAULT_OVERLAP = 80

# Executors receive this module's helpers by value, so the package need not
# be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _cut(text: str, sep: str) -> list[str]:
    """Cut before each ``sep`` so that it begins the following piece."""
    if sep == "":
        return list(text)
    head, *tail = text.split(sep)
    pieces = [head] + [sep + part for part in tail]
    return [p for p in pieces if p]


def _pack(pieces: list[str], size: int, overlap: int, out: list[str]) -> None:
    window: deque[str] = deque()
    total = 0
    for piece in pieces:
        n = len(piece)
        if window and total + n > size:
            out.append("".join(window))
            while window and (total > overlap or total + n > size):
                total -= len(window.popleft())
        window.append(piece)
        total += n
    if window:
        out.append("".join(window))


def _windows(text: str, size: int, overlap: int, out: list[str]) -> None:
    """Packing of single characters in closed form: windows of ``size`` stepping by ``size - overlap``.

    Every piece is one character, so a closing chunk always keeps exactly its
    last ``overlap`` characters; slicing gives the same chunks without making
    one string per character.
    """
    step = size - overlap
    start = 0
    out.append(text[:size])
    while start + size < len(text):
        start += step
        out.append(text[start:start + size])


def _split(text: str, seps: tuple[str, ...], size: int, overlap: int, out: list[str]) -> None:
    for i, sep in enumerate(seps):
        if sep == "" or sep in text:
            finer = seps[i + 1:]
            break
    if sep == "":
        if text:
            _windows(text, size, overlap, out)
        return
    pending: list[str] = []
    for piece in _cut(text, sep):
        if len(piece) < size:
            pending.append(piece)
            continue
        if pending:
            _pack(pending, size, overlap, out)
            pending = []
        if finer:
            _split(piece, finer, size, overlap, out)
        else:
            out.append(piece)
    if pending:
        _pack(pending, size, overlap, out)


def check_chunk_params(size: int, overlap: int) -> None:
    if size < 1 or overlap < 0 or overlap >= size:
        raise ValueError(f"chunking needs 0 <= overlap < size, got size={size}, overlap={overlap}")


def chunk_text(text: str | None, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP) -> list[str]:
    """Chunks of one text, stripped, empty ones dropped, in text order."""
    check_chunk_params(size, overlap)
    if text is None:
        return []
    raw: list[str] = []
    _split(text, SEPARATORS, size, overlap, raw)
    chunks = [c.strip() for c in raw]
    return [c for c in chunks if c]


def chunks_column(text: Column | str, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP) -> Column:
    """``array<string>`` of the chunks of each text, computed in Arrow batches."""
    check_chunk_params(size, overlap)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _chunks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: chunk_text(t, size, overlap) if isinstance(t, str) else [])

    return _chunks(F.col(text) if isinstance(text, str) else text)


def spread_for_python(df: DataFrame, key: str) -> DataFrame:
    """Deal documents over the session's shuffle partitions before a Python stage.

    Document sizes are skewed and a file can be a single split, while moving a
    text costs little beside chunking it. An explicit count keeps adaptive
    execution from merging the partitions again.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def chunk_documents(
    documents: DataFrame,
    size: int = DEFAULT_SIZE,
    overlap: int = DEFAULT_OVERLAP,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """One row per chunk: ``chunk_id BIGINT, source STRING, text STRING``.

    Chunk ids are positions in the document's chunk list, so they are dense and
    need no shuffle or window. NULL or blank texts give no rows.
    """
    docs = spread_for_python(documents.select(source_col, text_col), source_col)
    exploded = docs.select(
        F.col(source_col).alias("source"),
        F.posexplode(chunks_column(text_col, size, overlap)).alias("pos", "chunk"),
    )
    return exploded.select(
        F.col("pos").cast("bigint").alias("chunk_id"),
        "source",
        F.col("chunk").alias("text"),
    )
