"""A Merkle manifest of a table: one digest that stands for all rows, and a proof for each of them.

The rows of each group, such as a source, are the leaves of a tree in the order of their keys. ``RUN`` neighbouring nodes
have one parent, the SHA-256 of their digests, until one node remains. The groups' tops are the leaves of one more tree,
whose top is the digest of the whole table.

Only every ``STEP``-th level is stored, in subtrees of ``SPAN`` neighbouring nodes. Proofs are made from the top down. For
each stored subtree, the levels between are computed again from its nodes, every node takes its siblings from them, and
they are gone once the siblings are known. So a proof never needs a lookup of single nodes, and a large group is spread
over as many tasks as it has subtrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN, STEP = 3, 4
SPAN = RUN**STEP

SIBLINGS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """Digest of a row: of ``-`` for each null, and of length in bytes, ``:`` and value for everything else."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _parents(nodes: Column) -> Column:
    firsts = F.sequence(F.lit(1), F.size(nodes), F.lit(RUN))
    return F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice(nodes, i, F.lit(RUN)), ""), 256))


def _with_levels(subtrees: DataFrame) -> DataFrame:
    """Adds the nodes of each level of a subtree, ``level0`` to the top. A tree's only node has no parent."""
    grown = subtrees.withColumn("level0", F.col("members.digest"))
    for i in range(STEP):
        below = F.col(f"level{i}")
        grown = grown.withColumn(f"level{i + 1}", F.when(F.col("size") > RUN**i, _parents(below)).otherwise(below))
    return grown


def _siblings(i: Column) -> Column:
    """What stands before and after the ancestors of a subtree's i-th node in their runs, from the bottom up."""
    steps = []
    for level in range(STEP):
        nodes, at = F.col(f"level{level}"), F.floor(i / RUN**level).cast("int")
        first = at - at % RUN
        before = F.array_join(F.slice(nodes, first + 1, at - first), "")
        after = F.array_join(F.slice(nodes, at + 2, first + (RUN - 1) - at), "")
        steps.append(F.when(F.col("size") > RUN**level, F.struct(before.alias("before"), after.alias("after"))))
    return F.array_compact(F.array(*steps))


class Trees:
    """Trees over ``leaves``, rows of ``(tree, key, digest, row)``, one for each value of ``tree``, null included.

    Leaves are ordered by key, nulls first; equal keys are ordered by digest. ``row`` is a struct of narrow columns that
    come back with the proofs. The tables below ``folder`` are written once, and later steps start from them.
    """

    def __init__(self, leaves: DataFrame, folder: str):
        self.spark, self.folder = leaves.sparkSession, folder
        leaves.write.parquet(f"{folder}/rows")
        nodes = self._numbered(self.spark.read.parquet(f"{folder}/rows"))
        largest = nodes.agg(F.max("size")).first()[0] or 0
        self.levels = []
        while not self.levels or largest > 1:
            self.levels.append(self._stored(nodes, f"{folder}/level{len(self.levels) * STEP}"))
            top = _with_levels(self.levels[-1]).select("tree", "size", "subtree", F.col(f"level{STEP}")[0].alias("digest"))
            nodes = top.select("tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("subtree").alias("place"), "digest")
            largest = -(-largest // SPAN)
        self.tops = nodes.select("tree", "digest")

    def _numbered(self, leaves: DataFrame) -> DataFrame:
        """Adds each leaf's place in its tree and the tree's size. No task needs more than its range of the leaves."""
        order = ["tree", "key", "digest"]
        ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
        ranged.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{self.folder}/ordered")
        # the upper bits of such an id are the range, the lower ones count its rows
        rows = self.spark.read.parquet(f"{self.folder}/ordered").withColumn("range", F.shiftright("at", 33))
        pieces = rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
        tree = Window.partitionBy("tree")
        before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
        shifts = pieces.select(F.col("tree").alias("of"), F.col("range").alias("in"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
        placed = rows.join(shifts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
        return placed.select("tree", "size", (F.col("at") + F.col("shift")).alias("place"), "digest", "row")

    def _stored(self, nodes: DataFrame, path: str) -> DataFrame:
        subtree = F.floor(F.col("place") / SPAN).alias("subtree")
        member = F.struct(*[c for c in ("place", "digest", "row") if c in nodes.columns])
        gathered = nodes.groupBy("tree", "size", subtree).agg(F.array_sort(F.collect_list(member), _by_place).alias("members"))
        gathered.write.parquet(path)
        return self.spark.read.parquet(path)

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """``(tree, digest, row, siblings, tops)`` for each leaf.

        ``siblings`` leads from the leaf to the top; ``tops`` holds the tops on that way. ``above`` tells the same of the
        trees' own tops, if these are leaves of another tree.
        """
        if above is None:
            above = self.tops.select("tree", F.array().cast(SIBLINGS).alias("siblings"), F.array("digest").alias("tops"))
        known = above.withColumn("place", F.lit(0).cast("long"))
        for level in reversed(self.levels):
            known = known.select(F.col("tree").alias("of"), F.col("place").alias("in"), "siblings", "tops")
            both = _with_levels(level).join(known, F.col("tree").eqNullSafe(F.col("of")) & (F.col("subtree") == F.col("in")))
            numbers = F.sequence(F.lit(0), F.size("members") - 1)
            way = lambda i: F.struct(F.get("members", i).alias("m"), F.concat(_siblings(i), F.col("siblings")).alias("siblings"))
            known = both.select("tree", "tops", F.inline(F.transform(numbers, way))).select("tree", "m.*", "siblings", "tops")
        return known.drop("place")


def _by_place(a: Column, b: Column) -> Column:
    return (a["place"] - b["place"]).cast("int")


def proofs(leaves: DataFrame, folder: str) -> DataFrame:
    """``(tree, digest, row, siblings, tops)`` for each of ``leaves`` (see :class:`Trees`) in the manifest of the whole table.

    ``tops`` holds the top of the leaf's group and that of the table. An empty table has no proofs. Repeated rows are leaves of
    their own, with proofs of their own.
    """
    groups = Trees(leaves, f"{folder}/groups")
    row = F.struct("tree").alias("row")
    table = Trees(groups.tops.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", row), f"{folder}/table")
    above = table.proofs().select("row.tree", "siblings", F.concat(F.array("digest"), F.col("tops")).alias("tops"))
    return groups.proofs(above)


def siblings_digest(siblings: Column) -> Column:
    """Digest of all siblings on the way to the top."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s.before, s.after)), ""), 256)


def folded(digest: Column, siblings: Column) -> Column:
    """The top that a leaf's digest leads to; it equals the manifest's if the row is the one that was listed."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))
