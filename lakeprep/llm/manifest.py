"""A Merkle manifest of a dataset: one digest for all records, and a proof for each.

The records of a source are the leaves of its tree, in order of their ids. Every
``FAN`` neighbours become one node until a single one remains, and the trees of
all sources are joined into one in the same way. Built levels are stored as
blocks: the nodes of up to ``HEIGHT`` levels below one node, with a link to the
block that holds this node in turn. A recursive query then climbs from every
record to the root. It folds the digest of the record as it is found today, and
a record that was changed, moved or exchanged does not arrive at the root.

Copies of a record, NULL fields, NULL ids (first in order) and a NULL source (a
source of its own) are covered like any other. An empty table has no root and
gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.common import numbered, stored
from lakeprep.plans.datasets import scoped_conf

FAN = 3
HEIGHT = 6
_BLOCK = FAN**HEIGHT
#: Number of the tree above the trees of the sources.
_TOP = -1

#: Digests travel as 32 bytes and are written as text where they are hashed again.
CLIMB_SQL = """
WITH RECURSIVE climb (id, leaf, block, path, subtree, root) AS (
    SELECT id, unhex(leaf), block, named_struct('place', place, 'digest', unhex(claimed), 'siblings', X''), unhex(subtree), unhex(subtree)
    FROM {leaves}
    UNION ALL
    SELECT id, leaf, above, named_struct('place', above_place, 'digest', up.digest, 'siblings', up.siblings),
           coalesce(subtree, if(is_last, unhex(top), NULL)), if(above IS NULL, unhex(top), NULL)
    FROM (
        SELECT c.id, c.leaf, c.subtree, b.above, b.above_place, b.is_last, b.top,
               aggregate(b.levels, c.path, (at, level) -> named_struct(
                   'place', at.place div {fan},
                   'digest', unhex(sha2(concat(
                       array_join(slice(level, int(at.place - at.place % {fan} + 1), int(at.place % {fan})), ''),
                       lower(hex(at.digest)),
                       array_join(slice(level, int(at.place + 2), int({fan} - 1 - at.place % {fan})), '')), 256)),
                   'siblings', concat(at.siblings, unhex(concat(
                       array_join(slice(level, int(at.place - at.place % {fan} + 1), int(at.place % {fan})), ''),
                       array_join(slice(level, int(at.place + 2), int({fan} - 1 - at.place % {fan})), '')))))) AS up
        FROM climb c JOIN {blocks} b
          ON c.block = b.block AND b.part = if(c.block.step = 0 AND c.block.tree >= 0, 0, pmod(xxhash64(c.id), {parts}))
    )
)
SELECT id, lower(hex(leaf)) AS leaf, lower(hex(subtree)) AS subtree, lower(hex(root)) AS root,
       sha2(lower(hex(path.siblings)), 256) AS proof, lower(hex(path.digest)) AS folded
FROM climb WHERE block IS NULL
"""


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a record's fields; each is written with its length in bytes, so that no two records read alike."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _block(tree: Column, step: Column, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), step.cast("int").alias("step"), F.floor(place / _BLOCK).alias("number"))


def _blocks(nodes: DataFrame, step: int) -> DataFrame:
    """Blocks over the nodes ``tree, size, place, digest`` of trees that have ``size`` > 1 nodes left."""
    joined = lambda level: F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN).cast("int")), lambda i: F.sha2(F.array_join(F.slice(level, i * FAN + 1, FAN), ""), 256))
    height = reduce(Column.__add__, ((F.col("size") > FAN**k).cast("int") for k in range(HEIGHT)))
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("place") / _BLOCK).alias("number")).agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("own"))
    levels = F.reduce(F.sequence(F.lit(1), height), F.array(F.col("own.digest")), lambda built, _: F.concat(built, F.array(joined(F.element_at(built, -1)))))
    built = grouped.withColumn("levels", levels)
    return built.select(
        "tree", "number", F.struct(F.col("tree").cast("long").alias("tree"), F.lit(step).alias("step"), "number").alias("block"),
        F.slice("levels", 1, F.size("levels") - 1).alias("levels"), F.element_at("levels", -1)[0].alias("top"),
        F.ceil(F.col("size") / _BLOCK).alias("left"),
    )


def _tree(nodes: DataFrame, largest: int) -> DataFrame:
    """All blocks of the trees over ``nodes``; ``left`` is 1 in the last block of a tree."""
    found, step = [], 0
    while largest > 1:
        found.append(stored(_blocks(nodes, step), "blocks"))
        nodes = found[-1].filter("left > 1").select("tree", F.col("left").alias("size"), F.col("number").alias("place"), F.col("top").alias("digest"))
        largest, step = -(-largest // _BLOCK), step + 1
    return reduce(DataFrame.union, found)


def manifest_proofs(records: DataFrame) -> DataFrame:
    """``id, leaf, subtree, root, proof, folded`` for each record of ``id, source, digest, claimed``.

    ``digest`` goes into the manifest, ``claimed`` is the digest of the record as
    it is found today. ``subtree`` is the root of the source's tree and ``proof``
    the digest of all siblings on the way up. ``folded`` equals ``root`` where
    the claimed digest belongs to the manifest at this place. Further columns are left out.
    """
    spark = records.sparkSession
    ordered = numbered(stored(records.select("id", "source", "digest", "claimed"), "leaves"), "source", "id", "digest", "claimed")
    sources = numbered(ordered.groupBy("source").agg(F.min("index").alias("start"), F.count("*").alias("size")), "start")
    sources = stored(sources.withColumnRenamed("index", "tree"), "trees")
    largest, trees = sources.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    leaves = ordered.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn("place", F.col("index") - F.col("start"))
    inner = leaves.filter("size > 1").select("tree", "size", "place", "digest")
    nothing = spark.createDataFrame([], "tree long, number long, block struct<tree: long, step: int, number: long>, levels array<array<string>>, top string, left long")
    blocks = _tree(inner, largest) if largest > 1 else nothing
    roots = blocks.filter("left = 1").select("tree", F.col("top").alias("digest")).union(leaves.filter("size = 1").select("tree", "digest"))
    upper = _tree(roots.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(trees).alias("size"), F.col("tree").alias("place"), "digest"), trees) if trees > 1 else nothing
    to_top = F.when(F.lit(trees > 1), _block(F.lit(_TOP), F.lit(0), F.col("tree")))
    is_last, inside = F.col("left") == 1, F.col("tree") != _TOP
    linked = blocks.union(upper).select(
        "block", "levels", "top", (is_last & inside).alias("is_last"),
        F.when(~is_last, _block(F.col("tree"), F.col("block.step") + 1, F.col("number"))).when(inside, to_top).alias("above"),
        F.when(is_last, F.col("tree") % _BLOCK).otherwise(F.col("number") % _BLOCK).alias("above_place"),
    )
    alone = F.col("size") == 1
    climbers = leaves.select(
        "id", F.col("digest").alias("leaf"), "claimed",
        F.when(alone, to_top).otherwise(_block(F.col("tree"), F.lit(0), F.col("place"))).alias("block"),
        F.when(alone, F.col("tree") % _BLOCK).otherwise(F.col("place") % _BLOCK).alias("place"),
        F.when(alone, F.col("digest")).alias("subtree"),
    )
    # All records meet in the upper blocks. Each part of them gets its own copy of these few, so no task is hot.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    copies = F.when((F.col("block.step") == 0) & (F.col("block.tree") >= 0), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = stored(linked.withColumn("part", F.explode(copies)), "blocks")
    # The recursion keeps to these settings while it runs, so its result is stored within the block.
    with scoped_conf(spark, {"spark.sql.cteRecursionRowLimit": -1, "spark.sql.adaptive.skewJoin.enabled": "false"}):
        return stored(spark.sql(CLIMB_SQL, leaves=climbers, blocks=dealt, fan=FAN, parts=parts), "proofs")
