"""Helpers of the training-data operators: lineage cuts and NumPy views of text columns."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakeprep.plans.datasets import scoped_conf
from lakeprep.session import new_workspace

_BLOCK_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23
#: For rows of a few MB. Spark reads up to 4,096 rows of a row group at once, and Parquet
#: first looks at a row group's size after 100 rows, so both would hold hundreds of MB.
#: Dictionaries would be tried anew, and mostly given up, in each of the small row groups.
LARGE_ROWS = {"parquet.block.size": 1 << 23, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1, "parquet.enable.dictionary": "false"}
_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def stored(df: DataFrame, label: str, options: dict[str, int | str] | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, with the given options of the Parquet writer, and read it back.

    This cuts the lineage: what is built on the result survives the loss of an
    executor without repeating the work behind it. Python workers get the rows
    in batches of a few MB, which bounds the memory outside the JVM's heap.
    """
    path = new_workspace(df.sparkSession, label)
    with scoped_conf(df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}):
        df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place in the given order as ``index``, from 0. Rows are sorted in ranges, never in one task."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranged.select("*", F.monotonically_increasing_id().alias("_at")), "order")
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("index", F.col("_start") + within).drop("_part", "_start", "_at")


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts end to end, and the n + 1 offsets between them.

    NULL counts as an empty text.
    """
    filled = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = filled.buffers()
    if ends is None or not len(filled):
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8 bytes; NULL gives an empty text."""
    raw, offsets = utf8(texts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield raw[start:end].tobytes()


def text_blocks(text: bytes, size: int = _BLOCK_BYTES) -> Iterator[bytes]:
    """A text in parts of bounded size, cut at ASCII white space, so that a huge text fits in memory."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Words between ASCII white space, in lists of bounded size."""
    return map(bytes.split, text_blocks(text))


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets; 0 for an empty span."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        raw, offsets = utf8(texts)
        space = _IS_SPACE[raw]
        begins = ~space
        begins[1:] &= space[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = ~space[heads]
        return pa.array(sums_between(begins, offsets))

    return count(text)
