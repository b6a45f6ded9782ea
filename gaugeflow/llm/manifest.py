"""A Merkle tree over the rows of a table, with a proof for every row.

Rows are the leaves of one tree for each group; the roots of these trees are
the leaves of a last one, whose root stands for the whole table. Whoever has a
row and its proof can recompute that root without the rest of the table.

Proofs come from pointer jumping. Each node starts with a pointer to its parent
and the siblings it has there. Joining the nodes with themselves doubles the
distance of every pointer and concatenates the siblings, so a tree of any
height needs few joins. The siblings of leaves are kept once, in their parent,
and the leaves take the last jump from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.running import running_sums
from gaugeflow.llm.scratch import stored, unused_name

#: Nodes that share a parent.
WIDTH = 8


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of texts put end to end."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column | str) -> Column:
    """Digest of a row's values, each as its length in bytes, a colon and its text; NULL is ``-``.

    The lengths tell apart rows whose values only run together to the same text.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def prove_rows(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with a struct column ``proof``: ``subroot``, ``root`` and ``path``.

    ``leaf`` is the column with each row's digest. The leaves of a group ascend
    by ``order``, NULL first, and rows equal in it by their digest; the groups
    ascend as text, NULL first. ``path`` lists the siblings ``before`` and
    ``after`` each node from the leaf up. An empty table gives no rows. The
    rows are shuffled with all their columns, so leave long texts out; a column
    that is already called ``proof`` stays, and the new one gets underscores.
    """
    leaves = rows.select(
        # Unlike the group itself, this key is never NULL and sorts NULL first.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"),
        F.col(order).alias("rank"),
        F.col(leaf).alias("node"),
        F.struct("*").alias("row"),
    )
    proved = _climb(_placed(leaves, "rank", "node"), _through_last_tree)
    proof = F.struct("goal.subroot", "goal.root", "path")
    return proved.select("row.*", proof.alias(unused_name(rows, "proof")))


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, and its ``width``: how many leaves it has."""
    counted = stored(leaves.withColumn("one", F.lit(1).cast("long")), "leaves")
    return running_sums(counted, "tree", order, {"one": "place"}).withColumnRenamed("place_total", "width").drop("one")


def _through_last_tree(roots: DataFrame) -> DataFrame:
    """The roots of all trees with their ``path`` in the last tree, and their ``goal``: that tree's root and their own."""
    leaves = roots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "node")
    last = _climb(
        _placed(leaves, "rank"),
        lambda root: root.withColumn("path", F.array().cast("array<struct<before:string,after:string>>")).withColumn(
            "goal", F.col("node")
        ),
    )
    above = last.select(F.col("rank").alias("tree"), "path", F.col("goal").alias("root"))
    return roots.join(above, "tree").withColumn("goal", F.struct(F.col("node").alias("subroot"), "root"))


def _climb(leaves: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``leaves`` with ``path`` and ``goal``; ``finish`` adds these two to the roots of the trees."""
    leaves = stored(leaves, "placed")
    nodes = _nodes_above(leaves)
    height = nodes.agg(F.max("level")).first()[0] or 0
    runs = nodes.select(
        "tree", F.col("level").alias("up"), F.col("place").alias("over"), F.col("run").alias("beside")
    )
    below = nodes.where("width > 1").withColumn("up", F.col("level") + 1).withColumn("over", _parent_place())
    linked = below.join(runs, ["tree", "up", "over"]).withColumn("path", F.array(_siblings("beside")))
    roots = finish(nodes.where("width = 1"))
    columns = ["tree", "level", "place", "run", "up", "over", "path", "goal"]
    paths = linked.drop("beside").unionByName(roots, allowMissingColumns=True).select(*columns)
    reach = 1
    while reach < height:
        paths, reach = stored(_jump(stored(paths, "paths")), "paths"), reach * 2
    alone = F.col("width") == 1
    last = leaves.withColumn("up", F.when(alone, 0).otherwise(1)).withColumn("over", _parent_place())
    ends = paths.select("tree", F.col("level").alias("up"), F.col("place").alias("over"), "run", "path", "goal")
    whole = F.when(alone, F.col("path")).otherwise(F.concat(F.array(_siblings("run")), "path"))
    return last.join(ends, ["tree", "up", "over"]).withColumn("path", whole).drop("up", "over", "run")


def _parent_place() -> Column:
    return F.floor(F.col("place") / WIDTH)


def _siblings(run: str) -> Column:
    """What stands before and after a node in the run of its parent."""
    at = (F.col("place") % WIDTH).cast("int")
    before, after = F.slice(run, F.lit(1), at), F.slice(run, at + 2, F.lit(WIDTH))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _nodes_above(leaves: DataFrame) -> DataFrame:
    """All nodes over the leaves by ``level``, each with the ``run`` of its children; a lone leaf is level 0."""
    level, widest = 0, leaves.agg(F.max("width")).first()[0] or 0
    below = leaves.select("tree", "place", "width", "node")
    nodes = below.where("width = 1").select("*", F.lit(None).cast("array<string>").alias("run"), F.lit(0).alias("level"))
    while widest > 1:
        level, widest = level + 1, -(-widest // WIDTH)
        children = F.array_sort(F.collect_list(F.struct("place", "node")))
        parents = (
            below.where("width > 1")
            .groupBy("tree", _parent_place().alias("place"))
            .agg(F.ceil(F.first("width") / WIDTH).alias("width"), F.transform(children, lambda n: n["node"]).alias("run"))
        )
        below = stored(parents.withColumn("node", digest(F.array_join("run", ""))), "nodes")
        nodes = nodes.unionByName(below.withColumn("level", F.lit(level)))
    return nodes


def _jump(paths: DataFrame) -> DataFrame:
    """Every pointer moved on to where its target points, with the target's siblings added."""
    targets = paths.select(
        "tree", F.col("level").alias("up"), F.col("place").alias("over"),
        F.col("up").alias("further"), F.col("over").alias("beyond"),
        F.col("path").alias("rest"), F.col("goal").alias("end"),
    )
    return paths.join(targets, ["tree", "up", "over"], "left").select(
        "tree", "level", "place", "run", F.col("further").alias("up"), F.col("beyond").alias("over"),
        F.concat("path", F.coalesce("rest", F.array().cast(paths.schema["path"].dataType))).alias("path"),
        F.coalesce("goal", "end").alias("goal"),
    )
