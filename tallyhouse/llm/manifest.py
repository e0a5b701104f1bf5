"""A Merkle manifest of a dataset: one digest that stands for every row, and short proofs.

Rows are leaves in the order of their key, in one tree for each group; the roots
of these are the leaves of a last tree. Runs of ``WIDTH`` neighbouring nodes have
one parent. Only every ``STRIDE``-th level is stored. Where a proof needs a level
between, it is worked out again from the stored nodes below it, at most
``WIDTH ** STRIDE`` at a time, and not kept.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import run_folder

WIDTH = 3
STRIDE = 4
BLOCK = WIDTH**STRIDE


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf(*values: Column) -> Column:
    """Digest of a row: each value's length in bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / WIDTH).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(nodes, WIDTH * i + 1, WIDTH), "")))


def _with_levels(blocks: DataFrame) -> DataFrame:
    """Work out the levels above each block's ``nodes``, as far as the tree of ``total`` nodes goes.

    ``level_0`` to ``level_<STRIDE>`` hold the nodes; where one node was left, further levels repeat it.
    """
    blocks = blocks.withColumn("level_0", F.col("nodes.node"))
    for k in range(STRIDE):
        below = F.col(f"level_{k}")
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(F.col("total") > WIDTH**k, _parents(below)).otherwise(below))
    return blocks


def _siblings(at: Column) -> Column:
    """The siblings of the node at ``at`` in its block, one struct for each level: those before and those after it."""

    def on(k: int) -> Column:
        here, level = F.floor(at / WIDTH**k).cast("int"), F.col(f"level_{k}")
        place = here % WIDTH
        return F.struct(F.array_join(F.slice(level, here - place + 1, place), "").alias("before"),
                        F.array_join(F.slice(level, here + 2, WIDTH - 1 - place), "").alias("after"))

    return F.filter(F.array(*(F.when(F.col("total") > WIDTH**k, on(k)) for k in range(STRIDE))), lambda s: s.isNotNull())


def fold(node: Column, siblings: Column) -> Column:
    """The root that follows from a node and its siblings, level by level."""
    return F.aggregate(siblings, node, lambda below, s: digest(F.concat(s["before"], below, s["after"])))


def _blocks(nodes: DataFrame) -> DataFrame:
    """The nodes that share a stored node above them, in order; ``BLOCK`` at most."""
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "node", "row"))).alias("nodes"))


def _grow(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The stored levels of the trees named in ``tree``, up to the one where each has a single node.

    Leaves are taken by ``key``, equal ones by digest. They are sorted over all
    tasks, so a tree with most of them is shared among many.
    """
    (leaves.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node").drop("key")
     .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33))
     .write.parquet(f"{folder}/sorted"))
    read = leaves.sparkSession.read
    rows = read.parquet(f"{folder}/sorted")
    parts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # one row for each task that holds some of its leaves
    parts = parts.select("tree", "task", F.sum("n").over(tree).alias("total"),
                         (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"))
    levels = [rows.join(parts, ["tree", "task"]).select(
        "tree", (F.col("at") + F.col("shift")).alias("place"), "total", "node", "row")]
    most = levels[0].agg(F.max("total")).first()[0] or 0
    while len(levels) == 1 or most > 1:
        above = _with_levels(_blocks(levels[-1])).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
            F.col(f"level_{STRIDE}")[0].alias("node"), F.lit(None).cast("int").alias("row"))
        above.write.parquet(f"{folder}/level-{len(levels)}")
        levels.append(read.parquet(f"{folder}/level-{len(levels)}"))
        most = -(-most // BLOCK)
    return levels


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their siblings on the way up, to which ``roots`` adds those beyond each tree's root."""
    above = roots.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        blocks = _with_levels(_blocks(level)).join(above.withColumnRenamed("place", "block"), ["tree", "block"])
        way = lambda n: F.concat(_siblings(n["place"] % BLOCK), F.col("siblings"))
        nodes = F.transform("nodes", lambda n: F.struct(n["place"].alias("place"), n["node"].alias("node"), n["row"].alias("row"),
                                                        way(n).alias("siblings")))
        above = blocks.select("tree", "root", F.explode(nodes).alias("n")).select("tree", "root", "n.*")
        if level is not levels[0]:
            above = above.select("tree", "root", "place", "siblings")
    return above


@dataclass
class Manifest:
    root: str
    rows: list[DataFrame]  # stored levels of the groups' trees
    groups: list[DataFrame]  # those of the tree over their roots


def build(table: DataFrame, columns: list[str], group: str, key: str, keep: list[str] | None = None) -> Manifest:
    """Make the manifest of ``table``: the values in ``columns`` count, by ``group`` (null first) and ``key``.

    ``keep`` names the columns that proofs should carry (default: all). Repeated
    rows are leaves of their own. An empty table has the digest of nothing as its root.
    """
    folder = run_folder(table.sparkSession, "manifest")
    column = lambda c: F.col(f"`{c}`")
    kept = F.struct(*map(column, table.columns if keep is None else keep))
    name = F.coalesce(F.concat(F.lit("="), column(group).cast("string")), F.lit(""))
    rows = _grow(table.select(name.alias("tree"), column(key).alias("key"), leaf(*map(column, columns)).alias("node"),
                              kept.alias("row")), f"{folder}/rows")
    groups = _grow(rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.col("tree").alias("row")),
                   f"{folder}/groups")
    root = groups[-1].first()
    return Manifest(root.node if root else hashlib.sha256().hexdigest(), rows, groups)


def prove(manifest: Manifest) -> DataFrame:
    """For each row: struct ``row``, ``leaf``, ``subroot`` (its group's), ``root`` and ``siblings``.

    ``fold(leaf, siblings)`` gives the root; from another leaf it gives another one.
    """
    top = manifest.groups[-1].select("tree", F.lit(None).cast("string").alias("root"),
                                     F.expr("cast(array() as array<struct<before:string, after:string>>)").alias("siblings"))
    groups = _descend(manifest.groups, top).select(F.col("row").alias("tree"), F.col("node").alias("root"), "siblings")
    return _descend(manifest.rows, groups).select(
        "row", F.col("node").alias("leaf"), F.col("root").alias("subroot"), F.lit(manifest.root).alias("root"), "siblings")
