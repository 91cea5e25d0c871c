"""Mix sources to target weights by pivotal rounding of copy counts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.common import stored, word_count
from lakeprep.sources.tables import read_input

_CELL_ROWS = 1 << 11
_FAN_IN = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """``source, n_docs, source_size, target`` for rows of ``source, size``.

    ``weights`` go to the sources in code point order, NULL last, and repeat.
    The targets share the total size by weight. One that would exceed
    ``most_copies`` times its source's size stops there, and the rest share the
    excess in the same way.
    """
    spark = sizes.sparkSession
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    ranked = sources.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex().map(lambda x: (*x[0], weights[x[1] % len(weights)]))
    ranked = stored(spark.createDataFrame(ranked, "source string, n_docs long, source_size long, weight long"), "sources")
    limit = F.col("source_size") * most_copies
    total, weight = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    share, stopped = (total or 0) / (weight or 1), -1
    while True:
        full = limit <= F.col("weight") * F.lit(share)
        now, taken, left = ranked.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if now == stopped or not left:
            break
        share, stopped = (total - (taken or 0)) / left, now
    return ranked.select("source", "n_docs", "source_size", F.least(limit.cast("double"), F.col("weight") * F.lit(share)).alias("target"))


def _transfer(a: list, b: list, random: Random) -> None:
    """Move probability mass between two documents until one is settled.

    The words expected from both together stay the same, and so does each
    document's own expectation over many seeds.
    """
    to_a, to_b = min(a[0] * (1 - a[1]), b[0] * b[1]), min(a[0] * a[1], b[0] * (1 - b[1]))
    if random.random() * (to_a + to_b) >= to_b:
        a, b, to_a = b, a, to_b
    a[1], b[1] = (1.0 if to_a == a[0] * (1 - a[1]) else a[1] + to_a / a[0]), (0.0 if to_a == b[0] * b[1] else b[1] - to_a / b[0])


def _settle(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Pair the documents of each cell as they come; at most one of a cell stays open."""
    cell, open_, random = None, None, Random(0)
    for batch in batches:
        chances, settled = batch.column("chance").to_pylist(), []
        keep = [True] * batch.num_rows
        for k, (key, size) in enumerate(zip(batch.column("cell").to_pylist(), batch.column("size").to_pylist(), strict=True)):
            if key != cell:
                if open_:
                    settled.append(_closed(open_, random, last))
                cell, open_, random = key, None, Random(key)
            new = [size, chances[k], batch, k]
            if not 0 < new[1] < 1 or not size:
                chances[k] = float(new[1] >= 1)
                continue
            if open_:
                _transfer(open_, new, random)
            pair = [x for x in (open_, new) if x]
            open_ = next((x for x in pair if 0 < x[1] < 1), None)
            for x in pair:
                if x is open_:
                    if x[2] is batch:
                        keep[x[3]] = False
                elif x[2] is batch:
                    chances[x[3]], keep[x[3]] = x[1], True
                else:
                    settled.append(_row(x))
        yield from settled
        yield _with_chance(batch, chances).filter(pa.array(keep))
        if open_ and open_[2] is batch:
            open_[2], open_[3] = batch.slice(open_[3], 1).take(pa.array([0])), 0
    if open_:
        yield _closed(open_, random, last)


def _with_chance(batch: pa.RecordBatch, chances: list[float]) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))


def _row(x: list) -> pa.RecordBatch:
    return _with_chance(x[2].slice(x[3], 1), [x[1]])


def _closed(x: list, random: Random, last: bool) -> pa.RecordBatch:
    return _row([x[0], float(random.random() < x[1]) if last else x[1], *x[2:]])


def _rounded(rows: DataFrame, cells: int, seed: int) -> DataFrame:
    """``rows`` with every ``chance`` settled to 0 or 1 through a tree of cells."""
    done = None
    while True:
        keyed = rows.withColumn("cell", F.xxhash64("source", "cell_no", F.lit(cells), F.lit(seed)))
        ordered = keyed.repartition("cell").sortWithinPartitions("cell", F.xxhash64("id", F.lit(seed + 1)), "id", "size")
        settled = stored(ordered.mapInArrow(partial(_settle, last=cells == 1), keyed.schema), "copies")
        whole = settled.filter("chance IN (0, 1)")
        done = whole if done is None else done.union(whole)
        if cells == 1:
            return done
        rows = settled.filter("chance NOT IN (0, 1)").drop("cell").withColumn("cell_no", F.floor(F.col("cell_no") / _FAN_IN))
        cells = math.ceil(cells / _FAN_IN)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """``id, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` is the number of words (0 for NULL) and ``copies`` how often the
    mix takes the document. All documents of a source get the same expected
    number of copies. Its whole part is sure; the fractions are settled by
    pairing documents and moving mass from one to the other until one is 0 or 1.
    What stays open in a cell of documents meets that of other cells, up to one
    document per source, which a last draw settles. Documents above their
    source's mean size go first, and the others make up for what that draw
    missed, so a source ends within a document of mean size of its target.
    Cells and random numbers depend on ids and ``seed`` alone: a rerun agrees,
    however the rows are spread. Repeated rows count each for itself; documents
    without words are taken 0 times.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, most_copies), "targets").withColumnRenamed("source", "name")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "source", "size", "source_size", "target", F.floor(expected).alias("sure"), (expected - F.floor(expected)).alias("due"),
        (F.col("size") * F.col("n_docs") > F.col("source_size")).alias("large"), F.pmod(F.xxhash64("id", F.lit(seed)), F.ceil(F.col("n_docs") / _CELL_ROWS)).alias("cell_no"),
    )
    cells = math.ceil((targets.agg(F.max("n_docs")).first()[0] or 1) / _CELL_ROWS)
    first = _rounded(rows.filter("large").withColumn("chance", F.col("due")), cells, seed)
    missed = first.groupBy(F.col("source").alias("name")).agg(F.try_divide(F.sum(F.col("size") * (F.col("due") - F.col("chance"))), F.first("source_size") - F.sum("size")).alias("missed"))
    rest = rows.filter("NOT large").join(missed, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    made_up = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("due") + F.coalesce("missed", F.lit(0.0))))
    second = _rounded(rest.withColumn("chance", made_up).drop("missed"), cells, seed)
    return first.union(second).select(F.col("id").alias(id_col), "size", "source_size", "target", F.when(F.col("size") > 0, F.col("sure") + F.col("chance").cast("long")).otherwise(0).alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: the words that the mix takes from each document."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents with sources weighted 5, 2, 1 in turn and at most three copies of each document."""
    return mixed_documents(read_input(spark, data_dir, "documents"))
