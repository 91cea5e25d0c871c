"""Nearest neighbours by largest inner product: an NN-descent graph and greedy search on it.

Equal vectors are one node. The graph starts from brute force within leaves of a
few random projection trees, whose splits are fitted on a bounded sample.
NN-descent then improves it by joins: a node brings its neighbours, and those
whose neighbour it is, together, and each keeps the nearest it has met. This goes
on until few links change. A search starts at the query's own neighbours and
follows the graph until no nearer node is left to open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakeprep.llm.common import stored
from lakeprep.sources.tables import read_input

#: Trees are fitted on about so many rows, and so many levels deep at most. Every row is put in a leaf.
_FITTED_ROWS = 1 << 14
_MOST_SPLITS = 10
_LEAF_ROWS = 1 << 13
_SCORED_AT_ONCE = 1 << 9
_GROUPS_AT_ONCE = 1 << 9
_PAIRS_AT_ONCE = 1 << 18
#: Parts in which the links of a node that many name are ranked first.
_PARTS = 16
_LINKS = "node long, other long, score float, fresh boolean"
#: NN-descent ends when a round changes no larger share of the links.
_FEW_CHANGES = 0.001


def _matrix(column: pa.Array, kind: type = np.float32) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def inner_product(a: Column, b: Column) -> Column:
    """Inner product of two vector columns in double precision."""

    @arrow_udf("double")
    def product(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", _matrix(left, np.float64), _matrix(right, np.float64)) if len(left) else [], pa.float64())

    return product(a, b)


def _links(node: np.ndarray, other: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score.astype(np.float32)), pa.array(np.ones(len(node), bool))], ["node", "other", "score", "fresh"])


def _splits(sample: np.ndarray, depth: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A tree that halves the sample along random directions: direction and threshold of each inner node, level by level."""
    directions, thresholds = np.zeros(((1 << depth) - 1, sample.shape[1]), np.float32), np.zeros((1 << depth) - 1, np.float32)
    inside = [np.arange(len(sample))]
    for at in range(len(thresholds)):
        rows = inside[at]
        if len(rows) > 1:
            a, b = sample[random.choice(rows, 2, replace=False)]
            directions[at] = a - b
            along = sample[rows] @ directions[at]
            thresholds[at] = np.median(along)
            rows = rows[np.argsort(along, kind="stable")]
        inside += np.array_split(rows, 2)
    return directions, thresholds


def _leaf_of(vector: Column, splits: list[tuple[np.ndarray, np.ndarray]]) -> Column:
    """The leaf of a vector in each tree."""

    @arrow_udf("array<int>")
    def leaves(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors)
        found = np.zeros((len(rows), len(splits)), np.int32)
        for tree, (directions, thresholds) in enumerate(splits):
            at = found[:, tree]
            while len(at) and at[0] < len(thresholds):
                at[:] = 2 * at + 1 + (np.einsum("ij,ij->i", rows, directions[at]) >= thresholds[at])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(splits)), pa.array(found.ravel()))

    return leaves(vector)


def _halves(vectors: np.ndarray, rows: np.ndarray, random: np.random.Generator, most: int) -> Iterator[np.ndarray]:
    """Halve the rows along random directions until a part has at most ``most``."""
    if len(rows) <= most:
        yield rows
        return
    a, b = vectors[random.choice(rows, 2, replace=False)]
    order = rows[np.argsort(vectors[rows] @ (a - b), kind="stable")]
    for half in np.array_split(order, 2):
        yield from _halves(vectors, half, random, most)


def _leaf_links(leaf: pa.Table, keep: int, most: int) -> pa.Table:
    """The nearest nodes of each within a leaf. A leaf of more than ``most`` rows is halved further."""
    leaf = leaf.sort_by("node").combine_chunks()
    nodes, vectors = leaf.column("node").to_numpy(), _matrix(leaf.column("vector").chunk(0))
    found = []
    for part in _halves(vectors, np.arange(len(nodes)), np.random.default_rng(0), most):
        part = np.sort(part)
        many = min(keep, len(part) - 1)
        for start in range(0, len(part) if many else 0, _SCORED_AT_ONCE):
            own = np.arange(start, min(start + _SCORED_AT_ONCE, len(part)))
            score = vectors[part[own]] @ vectors[part].T
            score[own - start, own] = -np.inf
            enough = np.partition(score, -many, axis=1)[:, -many, None]
            nearer, tied = score > enough, score == enough
            at, best = np.nonzero(nearer | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= many - nearer.sum(axis=1, keepdims=True)))
            found.append(_links(nodes[part[own[at]]], nodes[part[best]], score[at, best]))
    return pa.Table.from_batches(found or [_links(nodes[:0], nodes[:0], vectors[:0, 0])])


def _nearest(links: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best links of each node, each other node once. A link is fresh until it is met again."""
    once = links.groupBy("node", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    return _best(once, keep)


def _best(links: DataFrame, keep: int, *within: str) -> DataFrame:
    best = Window.partitionBy("node", *within).orderBy(F.desc("score"), "other")
    return links.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= keep).drop("place")


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each group with each other, where one of the two is fresh.

    A member gets a link where the other is nearer than its farthest neighbour
    and not one of its neighbours yet.
    """

    def met(groups: np.ndarray, members: np.ndarray, fresh: np.ndarray, farthest: np.ndarray, known: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        heads = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        sizes = np.diff(np.append(heads, len(groups)))
        row, place = np.repeat(np.arange(len(heads)), sizes), np.arange(len(groups)) - np.repeat(heads, sizes)
        block = np.zeros((len(heads), sizes.max(), vectors.shape[1]), np.float32)
        names, known_at = np.full(block.shape[:2], -1), np.zeros(block.shape[:2], np.int64)
        known_at[row, place] = np.arange(len(groups))
        used, new = np.zeros(block.shape[:2], bool), np.zeros(block.shape[:2], bool)
        least = np.full(block.shape[:2], np.inf, np.float32)
        block[row, place], names[row, place], used[row, place], new[row, place], least[row, place] = vectors, members, True, fresh, farthest
        score = block @ block.transpose(0, 2, 1)
        nearer = (score > least[:, :, None]) & used[:, None, :] & (new[:, :, None] | new[:, None, :])
        nearer[:, np.arange(score.shape[1]), np.arange(score.shape[1])] = False
        group, one, two = np.nonzero(nearer)
        unknown = ~np.concatenate([(known[known_at[group[i : i + _PAIRS_AT_ONCE], one[i : i + _PAIRS_AT_ONCE]]] == names[group[i : i + _PAIRS_AT_ONCE], two[i : i + _PAIRS_AT_ONCE], None]).any(axis=1) for i in range(0, len(group) or 1, _PAIRS_AT_ONCE)])
        group, one, two = group[unknown], one[unknown], two[unknown]
        node, other, value = names[group, one], names[group, two], score[group, one, two]
        order = np.lexsort((-value, other, node))
        node, other, value = node[order], other[order], value[order]
        once = np.concatenate([[True], (node[1:] != node[:-1]) | (other[1:] != other[:-1])])[: len(node)]
        return _links(node[once], other[once], value[once])

    held: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = (*(batch.column(c).to_numpy(zero_copy_only=False) for c in range(4)), _matrix(batch.column(4), np.int64), _matrix(batch.column(5)))
        held = rows if held is None else tuple(np.concatenate(x) for x in zip(held, rows, strict=True))
        heads = np.flatnonzero(np.concatenate([[True], held[0][1:] != held[0][:-1]]))
        cuts = [0, *heads[_GROUPS_AT_ONCE:-1:_GROUPS_AT_ONCE]]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield met(*(x[start:end] for x in held))
        held = tuple(x[cuts[-1] :] for x in held)
    if held is not None:
        yield met(*held)


def neighbour_graph(vectors: DataFrame, neighbours: int = 32, trees: int = 6, meeting: int = 24, leaf_rows: int = _LEAF_ROWS) -> DataFrame:
    """``node, other, score``: about the nearest ``neighbours`` of each row of ``node, vector``.

    Each round of NN-descent lets the ``meeting`` nearest neighbours of every
    node meet, and as many of the nodes that have it as a neighbour. Pairs that
    met in an earlier round are left out.
    """
    size = vectors.count()
    fitted = vectors.filter(F.pmod(F.xxhash64("node"), F.lit(max(size, 1))) < _FITTED_ROWS).select("vector").toArrow().column(0).combine_chunks()
    depth = min(math.ceil(math.log2(max(1, size / leaf_rows))), _MOST_SPLITS)
    splits = [_splits(_matrix(fitted), depth, np.random.default_rng(tree)) for tree in range(trees)] if size else []
    leaves = vectors.select("node", "vector", F.posexplode(_leaf_of(F.col("vector"), splits)).alias("tree", "leaf"))
    grouped = leaves.repartition(trees << depth, "tree", "leaf").groupBy("tree", "leaf")
    graph = stored(_nearest(grouped.applyInArrow(lambda leaf: _leaf_links(leaf, neighbours, leaf_rows), _LINKS), neighbours), "graph")
    while graph.filter("fresh").count() > _FEW_CHANGES * neighbours * size:
        named = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "score", "fresh")
        back = _best(_best(named.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(_PARTS))), meeting, "part").drop("part"), meeting)
        own = vectors.select("node", F.col("node").alias("other"), F.lit(False).alias("fresh"))
        members = _best(graph, meeting).union(back).select("node", "other", "fresh").union(own).groupBy("node", "other").agg(F.max("fresh").alias("fresh"))
        members = members.withColumn("news", F.max("fresh").over(Window.partitionBy("node"))).filter("news")
        lists = graph.groupBy("node").agg(F.when(F.count("*") >= neighbours, F.min("score")).alias("farthest"), F.collect_list("other").alias("known"))
        filled = F.slice(F.concat(F.coalesce("known", F.array().cast("array<long>")), F.array_repeat(F.lit(-1).cast("long"), neighbours)), 1, neighbours)
        described = vectors.join(lists, "node", "left").withColumns({"farthest": F.coalesce("farthest", F.lit(float("-inf")).cast("float")), "known": filled}).withColumnRenamed("node", "other")
        together = members.join(described, "other").select("node", "other", "fresh", "farthest", "known", "vector").repartition("node").sortWithinPartitions("node")
        graph = stored(_nearest(graph.withColumn("fresh", F.lit(False)).union(together.mapInArrow(_meetings, _LINKS)), neighbours), "graph")
    return graph.drop("fresh")


def greedy_search(starts: DataFrame, graph: DataFrame, vectors: DataFrame, beam: int, opened: int = 64) -> DataFrame:
    """``node, other, score``: the ``beam`` nearest nodes that each of ``starts`` (column ``node``) reaches.

    A step opens the best ``opened`` nodes that were not opened yet and scores
    their neighbours. The search ends when all of the ``beam`` nearest are open.
    A search is one row. Its vector goes to the nodes to be scored, and those
    that are near enough come back with the names of their own neighbours.
    """
    named = graph.groupBy("node").agg(F.collect_list("other").alias("next"))
    nodes = stored(vectors.join(named, "node", "left").select("node", "vector", F.coalesce("next", F.array().cast("array<long>")).alias("next")), "nodes")
    place = lambda own, other, vector, following: F.struct((-inner_product(own, vector)).alias("far"), other.alias("other"), following.alias("next"))
    own = F.col("vector")
    reached = stored(nodes.join(starts.select("node"), "node").select("node", "vector", F.array(place(own, F.col("node"), own, F.col("next"))).alias("reached")), "search")
    to_node = nodes.select(F.col("node").alias("other"), F.col("vector").alias("its"), "next")
    while not reached.filter(F.exists("reached", lambda x: x["next"].isNotNull())).isEmpty():
        opening = F.slice(F.filter("reached", lambda x: x["next"].isNotNull()), 1, opened)
        turn = reached.withColumn("opening", opening)
        further = F.array_except(F.flatten("opening.next"), F.col("reached.other"))
        farthest = F.when(F.size("reached") >= beam, F.element_at("reached", -1)["far"])
        asked = turn.select("node", "vector", farthest.alias("farthest"), F.explode(further).alias("other"))
        scored = asked.join(to_node, "other").select("node", "farthest", place(own, F.col("other"), F.col("its"), F.col("next")).alias("found"))
        enough = F.col("farthest").isNull() | (F.col("found.far") <= F.col("farthest"))
        near = scored.select("node", F.lit(None).cast(vectors.schema["vector"].dataType).alias("vector"), F.when(enough, F.array("found")).alias("reached"))
        is_open = lambda x: F.array_contains("opening.other", x["other"])
        known = turn.select("node", "vector", F.transform("reached", lambda x: F.struct(x["far"].alias("far"), x["other"].alias("other"), F.when(~is_open(x), x["next"]).alias("next"))).alias("reached"))
        together = known.union(near).groupBy("node").agg(F.first("vector", ignorenulls=True).alias("vector"), F.flatten(F.collect_list("reached")).alias("reached"))
        reached = stored(together.withColumn("reached", F.slice(F.array_sort("reached"), 1, beam)), "search")
    return reached.select("node", F.explode("reached").alias("found")).select("node", "found.other", (-F.col("found.far")).alias("score"))


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` rows nearest to each query row, itself excluded.

    Nearness is the largest inner product of the original vectors in double
    precision; ties go to the smaller id. Vectors that are NULL, zero, hold NULL
    or non-finite components, or have another length than most, take no part.
    All queries get all other rows where there are at most ``k``. Copies of a
    vector share a node, which names its smallest ids.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query")).filter(F.coalesce(finite, F.lit(False)) & F.exists(vector_col, lambda x: x != 0))
    length = usable.agg(F.mode(F.size("vector"))).first()[0]
    usable = stored(usable.filter(F.size("vector") == F.lit(length)), "vectors")
    vectors = stored(usable.groupBy("vector").agg(F.min("id").alias("node")).select("node", "vector"), "vectors")
    named = stored(usable.join(vectors, "vector").select("node", "id", "is_query"), "vectors")
    copies = named.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("id"))).filter(F.col("place") <= k + 1).select(F.col("node").alias("other"), "id")
    queries = named.filter("is_query").select("node", F.col("id").alias("query_id"))
    graph = neighbour_graph(vectors)
    reached = greedy_search(queries.select("node").distinct(), graph, vectors, beam=6 * k)
    order = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    expanded = reached.join(copies, "other").select("node", F.col("id").alias("vec_id"), "score")
    nearest = expanded.withColumn("place", F.row_number().over(order("node"))).filter(F.col("place") <= k + 1)
    found = queries.join(nearest, "node").filter("query_id <> vec_id").withColumn("rank", F.row_number().over(order("query_id")))
    return found.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=20)
