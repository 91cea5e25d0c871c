"""Groups of embeddings that lie close together, by range search on a flat graph.

Equal vectors are one node. Nodes are dealt into overlapping shards, each a
cluster around a fixed random direction. A shard gives every member a list of
near nodes, pruned so that they lie in different directions, and the lists of all
shards are united into one flat graph. A search in a shard then starts from its
medoid, follows the graph to the query, and goes on from every node in range
until it finds no other. Cosines are computed in double precision, and a link
counts in one shard only, so links of large groups are summed and never listed.
At last the links of a fixed number of nodes are compared with all there are; if
too many are missing, the shards are made to overlap more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakeprep.llm.common import stored
from lakeprep.llm.components import smallest_reachable
from lakeprep.sources.tables import read_input

_SHARD_NODES = 1 << 11
_MOST_NODES = 1 << 12
_NEAR = 32
_DEGREE = 20
_SLACK = 1.2
_BEAM = 8
_AUDITED = 1 << 10
_PAIRS_AT_ONCE = 1 << 17
_SHARD = ["label", "width", "cell", "one", "two"]


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _cells(cells: int, overlap: int):
    """The ``overlap`` cells nearest to a vector. A cell is a pair of random directions, so their number may grow."""
    side = math.ceil(math.sqrt(cells))

    @arrow_udf("array<long>")
    def nearest(vectors: pa.Array) -> pa.Array:
        found: list = [None] * len(vectors)
        widths = np.diff(vectors.offsets.to_numpy())
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            own = _unit(vectors.take(pa.array(at)))
            random = np.random.default_rng(width)
            near, places = [], []
            for count in (side, math.ceil(cells / side)):
                directions = random.standard_normal((width, count))
                score = own @ (directions / np.linalg.norm(directions, axis=0))
                places.append(np.argsort(-score, axis=1, kind="stable")[:, :overlap])
                near.append(np.take_along_axis(score, places[-1], axis=1))
            both = (near[0][:, :, None] + near[1][:, None, :]).reshape(len(at), -1)
            names = (places[0][:, :, None] + places[1][:, None, :] * side).reshape(len(at), -1)
            best = np.take_along_axis(names, np.argsort(-both, axis=1, kind="stable")[:, :overlap], axis=1)
            for row, cell in zip(at, best, strict=True):
                found[row] = cell
        return pa.array(found, pa.list_(pa.int64()))

    return nearest


def _pruned(shard: pa.Table) -> pa.Table:
    """For each node of a shard the near ones that no nearer one leads to."""
    nodes, vectors = shard.column("node").to_numpy(), _unit(shard.column("vector"))
    many = min(_NEAR, len(nodes) - 1)
    lists = []
    for start in range(0, len(nodes) if many else 0, 256):
        own = np.arange(start, min(start + 256, len(nodes)))
        score = vectors[own] @ vectors.T
        score[own - start, own] = -np.inf
        near = np.argpartition(-score, many - 1, axis=1)[:, :many]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(score, near, axis=1), axis=1, kind="stable"), axis=1)
        distance = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(score, near, axis=1)))
        between = np.sqrt(np.maximum(0, 2 - 2 * vectors[near] @ vectors[near].transpose(0, 2, 1)))
        open_, kept = np.ones(near.shape, bool), np.zeros(near.shape, bool)
        for k in range(many):
            kept[:, k] = open_[:, k] & (kept.sum(axis=1) < _DEGREE)
            open_ &= ~(kept[:, k, None] & (_SLACK * between[:, k] <= distance))
        lists += [nodes[row[keep]] for row, keep in zip(near, kept, strict=True)]
    return pa.table({"node": nodes, "near": pa.array(lists or [[]] * len(nodes), pa.list_(pa.int64()))})


def _edges(nodes: np.ndarray, near: pa.ChunkedArray) -> np.ndarray:
    """Places of each node's neighbours within the shard, filled up with its own."""
    lists = near.combine_chunks()
    owner = np.repeat(np.arange(len(nodes)), np.diff(lists.offsets.to_numpy()))
    order = np.argsort(nodes)
    names = lists.flatten().to_numpy()
    place = order[np.minimum(np.searchsorted(nodes, names, sorter=order), len(nodes) - 1)]
    here = nodes[place] == names
    owner, place = owner[here], place[here]
    heads = np.searchsorted(owner, np.arange(len(nodes)))
    table = np.repeat(np.arange(len(nodes))[:, None], max(1, np.bincount(owner, minlength=1).max()), axis=1)
    table[owner, np.arange(len(owner)) - heads[owner]] = place
    return table


def _in_range(vectors: np.ndarray, edges: np.ndarray, least: float) -> np.ndarray:
    """Which nodes each node finds with a cosine of ``least`` or more."""
    size, rows = len(vectors), np.arange(len(vectors))[:, None]
    seen, found = np.eye(size, dtype=bool), np.eye(size, dtype=bool)
    medoid = np.argmax(vectors @ vectors.mean(axis=0))
    beam = np.stack([np.full(size, medoid), rows[:, 0]], axis=1)
    score = np.stack([vectors @ vectors[medoid], np.ones(size)], axis=1)
    seen[:, medoid], found[:, medoid] = True, found[:, medoid] | (score[:, 0] >= least)
    waiting = np.ones(beam.shape, bool)
    while waiting.any():
        place = np.argmax(np.where(waiting, score, -np.inf), axis=1)[:, None]
        busy = np.take_along_axis(waiting, place, axis=1)
        np.put_along_axis(waiting, place, False, axis=1)
        next_ = edges[np.take_along_axis(beam, place, axis=1)[:, 0]]
        new = busy & ~seen[rows, next_]
        value = np.where(new, np.einsum("qrd,qd->qr", vectors[next_], vectors), -np.inf)
        seen[rows, next_] |= busy
        found[rows, next_] |= value >= least
        beam, score, waiting = (np.concatenate(x, axis=1) for x in ((beam, next_), (score, value), (waiting, new)))
        best = np.argsort(-score, axis=1, kind="stable")[:, :_BEAM]
        beam, score, waiting = (np.take_along_axis(x, best, axis=1) for x in (beam, score, waiting))
    query, node = np.nonzero(found)
    while len(query):
        fresh = []
        for start in range(0, len(query), _PAIRS_AT_ONCE // edges.shape[1] + 1):
            some = slice(start, start + _PAIRS_AT_ONCE // edges.shape[1] + 1)
            pairs = (query[some, None] * size + edges[node[some]]).ravel()
            pairs = np.unique(pairs[~seen.ravel()[pairs]])
            seen.ravel()[pairs] = True
            one, two = np.divmod(pairs, size)
            fresh.append(pairs[np.einsum("pd,pd->p", vectors[one], vectors[two]) >= least])
        query, node = np.divmod(np.concatenate(fresh), size)
        found[query, node] = True
    return found | found.T


def _linked(shard: pa.Table, least: float) -> pa.Table:
    """Links of each member that count in this shard, and the smallest node that it reaches here."""
    nodes, copies, part = (shard.column(c).to_numpy() for c in ("node", "copies", "part"))
    cell, apart = shard.column("cell")[0].as_py(), shard.column("one")[0] != shard.column("two")[0]
    cells = shard.column("cells").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    vectors = _unit(shard.column("vector"))
    found = _in_range(vectors, _edges(nodes, shard.column("near")), least)
    np.fill_diagonal(found, False)
    links, reach, tied = np.zeros(len(nodes), np.int64), nodes.copy(), np.flatnonzero(found.any(axis=1))
    before = None
    while not np.array_equal(before, reach):
        before = reach.copy()
        for row in tied:
            reach[row] = min(reach[row], reach[found[row]].min())
    for lowest in np.unique(reach[tied]):  # the search may have missed a link between two that others connect
        group = np.flatnonzero(reach == lowest)
        near = vectors[group] @ vectors[group].T >= least
        np.fill_diagonal(near, False)
        for row, others in zip(group, near, strict=True):
            others = group[others]
            elsewhere = np.isin(cells[others], cells[row][cells[row] < cell]).any(axis=1)  # counted in that shard
            if apart:
                elsewhere |= part[others] == part[row]
            links[row] = copies[others[~elsewhere]].sum()
    return pa.table({"node": nodes, "links": links, "reach": reach})


def _audit(batches: Iterator[pa.RecordBatch], label: np.ndarray, width: np.ndarray, node: np.ndarray, vectors: list, least: float) -> Iterator[pa.RecordBatch]:
    """How many vectors of a partition each audited node should be linked with."""
    true = np.zeros(len(node), np.int64)
    for batch in batches:
        labels, widths, copies, nodes = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(4))
        for size in np.unique(widths):
            here, asked = np.flatnonzero(widths == size), np.flatnonzero(width == size)
            if len(asked):
                near = _unit(batch.column(4).take(pa.array(here))) @ _unit(pa.array([vectors[k] for k in asked])).T >= least
                near &= (labels[here, None] == label[asked]) & (nodes[here, None] != node[asked])
                true[asked] += copies[here] @ near
    yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(true)], ["node", "expected"])


def _links(nodes: DataFrame, cells: int, overlap: int, least: float) -> DataFrame:
    """``node, links, reach`` per node and shard, found by range search on the united graph.

    A shard that is too large is dealt into parts, and every two parts meet once.
    """
    dealt = stored(nodes.withColumn("cells", _cells(cells, overlap)("vector") if cells > 1 else F.array(F.lit(0).cast("long"))), "shards")
    parts = F.ceil(F.count("*") * 2 / _MOST_NODES).alias("parts")
    large = stored(dealt.select("label", "width", F.explode("cells").alias("cell")).groupBy("label", "width", "cell").agg(parts).filter("parts > 2"), "shards")

    def members(rows: DataFrame) -> DataFrame:
        each = rows.withColumn("cell", F.explode("cells")).join(large, ["label", "width", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        each = each.withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        return each.withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")}).drop("parts", "other").groupBy(*_SHARD)

    lists = members(dealt.select("label", "width", "node", "vector", "cells")).applyInArrow(_pruned, "node long, near array<long>")
    graph = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return stored(members(dealt.join(graph, "node")).applyInArrow(lambda shard: _linked(shard, least), "node long, links long, reach long"), "links")


def _recall(nodes: DataFrame, links: DataFrame, least: float) -> float:
    """The share of all links of ``_AUDITED`` nodes that were found, held against every vector."""
    asked = nodes.select("node", "label", "width", "vector").orderBy(F.xxhash64("node"), "node").limit(_AUDITED).toPandas()
    if asked.empty:
        return 1.0
    check = partial(_audit, label=asked["label"].to_numpy(), width=asked["width"].to_numpy(), node=asked["node"].to_numpy(), vectors=list(asked["vector"]), least=least)
    expected = nodes.select("label", "width", "copies", "node", "vector").mapInArrow(check, "node long, expected long").groupBy("node").agg(F.sum("expected").alias("expected"))
    seen = links.groupBy("node").agg(F.sum("links").alias("links"))
    total, found = expected.join(seen, "node", "left").agg(F.sum("expected"), F.sum(F.least("expected", F.coalesce("links", F.lit(0))))).first()
    return found / total if total else 1.0


def near_vector_groups(rows: DataFrame, least: float = 0.93, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row.

    Two vectors are linked if their labels are equal and their cosine is at least
    ``least``. ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the vector of that id. Vectors that are NULL, zero, of another
    length, or hold NULL or non-finite components have no links, nor do those
    without a label. Repeated rows are linked with each other. Further columns
    are left out.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(finite & F.col(label_col).isNotNull() & F.col(id_col).isNotNull(), F.lit(False))
    given = stored(rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"), usable.alias("usable")), "vectors")
    nodes = given.filter("usable").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    # An id that is given to several vectors names several nodes, so nodes get numbers of their own.
    nodes = stored(nodes.select(F.monotonically_increasing_id().alias("node"), F.col("node").alias("first"), "label", F.size("vector").alias("width"), "vector", "copies"), "vectors")
    largest = nodes.groupBy("label", "width").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    overlap = 3
    while True:
        cells = math.ceil(largest * overlap / _SHARD_NODES) if largest > _SHARD_NODES else 1
        links = _links(nodes, cells, min(overlap, cells), least)
        if overlap >= cells or _recall(nodes, links, least) >= recall:
            break
        overlap *= 2
    total = links.groupBy("node").agg(F.sum("links").alias("links"))
    reached = smallest_reachable(links.filter("reach <> node").select("node", "reach"))
    grouped = nodes.select("node", "first", "label", "vector", "copies").join(total, "node").join(reached, "node", "left")
    grouped = stored(grouped.withColumn("component", F.coalesce("component", "node")).drop("node"), "groups")
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    known = grouped.join(lowest, "component").select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable"))
    found = given.join(known, ["label", "vector", "usable"], "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings that share a label."""
    return near_vector_groups(read_input(spark, data_dir, "embeddings"))
