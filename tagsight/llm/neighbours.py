"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put into a leaf. A query visits leaves best bin first: a
priority queue holds the branches passed so far by their distance, and the nearest is opened next. How many leaves to
visit is calibrated: for some sampled queries the true neighbours among all vectors are found by brute force, and
visits are widened until the wanted share of these neighbours is reached.

Neighbouring leaves form groups, and each group's vectors meet the queries that visit one of its leaves in one task. Large
leaves and groups with many queries are split, so a task's size doesn't depend on how vectors are spread.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsight.session import ship_package


@dataclass
class Tree:
    """``centres[node]`` and ``children[node]`` of inner nodes; a child is a node, or leaf ``-1 - child``."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by its nearest centres."""
        found, waiting = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))] if self.centres else []
        while waiting:
            node, rows = waiting.pop()
            nearest = _distances(vectors[rows], self.centres[node]).argmin(1)
            for i, child in enumerate(self.children[node]):
                here = rows[nearest == i]
                if child < 0:
                    found[here] = -1 - child
                elif len(here):
                    waiting.append((child, here))
        return found

    def visits(self, query: np.ndarray):
        """Leaves in the order of the distance of their branches."""
        if not self.centres:
            yield 0
            return
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for distance, child in zip(_distances(query[None], self.centres[node])[0].tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances up to rounding, never below 0."""
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def fit_tree(sample: np.ndarray, leaf_size: int, branches: int = 8, seed: int = 3) -> Tree:
    """Split the sample by k-means until no part has more than ``leaf_size`` vectors or all of a part are equal."""
    rng, tree = np.random.default_rng(seed), Tree()

    def grow(rows: np.ndarray) -> int:
        distinct = np.unique(sample[rows], axis=0) if len(rows) > leaf_size else []
        if len(distinct) < 2:
            tree.leaves += 1
            return -tree.leaves
        centres = distinct[rng.choice(len(distinct), min(branches, len(distinct)), replace=False)]
        for _ in range(10):
            nearest = _distances(sample[rows], centres).argmin(1)
            centres = np.stack([sample[rows[nearest == i]].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        nearest = _distances(sample[rows], centres).argmin(1)
        used = np.unique(nearest)
        if len(used) < 2:
            tree.leaves += 1
            return -tree.leaves
        node = len(tree.centres)
        tree.centres.append(centres[used])
        tree.children.append([])
        tree.children[node] = [grow(rows[nearest == i]) for i in used]
        return node

    grow(np.arange(len(sample)))
    return tree


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)`` in double precision, without vectors that are null, zero or hold null or non-finite components.

    If lengths differ, only vectors of the most frequent length take part.
    """
    x = F.col("x")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) | ~F.exists(x, lambda v: v != 0)
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(x.isNotNull()).where(~bad)
    length = good.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return good.where(F.size("x") == (length.length if length else 0))


def nearest_in(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of some vectors, ties to the smaller id, without the query's own id."""
    distances = np.sqrt(((vectors - query) ** 2).sum(1))
    distances[ids == query_id] = np.inf
    if len(ids) > k:
        near = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
    else:
        near = np.arange(len(ids))
    order = near[np.lexsort((ids[near], distances[near]))][:k]
    return [(query_id, int(ids[i]), float(distances[i])) for i in order if distances[i] < np.inf]


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def brute_force(vectors: DataFrame, queries: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    """The true neighbours of a few given queries among all vectors, with the vectors ``x``."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(batches):
        for rows in batches:
            if len(rows):
                ids, x = rows.vec_id.to_numpy(), np.stack(rows.x)
                at = {v: i for i, v in enumerate(ids.tolist())}
                found = [f for q, query in shared.value for f in nearest_in(ids, x, q, query, k)]
                yield pd.DataFrame([(*f, x[at[f[1]]]) for f in found], columns=["query_id", "vec_id", "score", "x"])

    return _best(vectors.mapInPandas(search, "query_id long, vec_id long, score double, x array<double>"), k)


def calibrate(vectors: DataFrame, tree: Tree, queries: list[tuple[int, np.ndarray]], k: int, recall: float) -> int:
    """The number of leaves to visit so that ``recall`` of the true neighbours is found."""
    true = brute_force(vectors, queries, k).select("query_id", "x").collect()
    if not true:
        return tree.leaves
    order = {q: {leaf: i for i, leaf in enumerate(tree.visits(x))} for q, x in queries}
    leaves = tree.leaf_of(np.array([r.x for r in true]))
    needed = sorted(order[r.query_id][leaf] + 1 for r, leaf in zip(true, leaves.tolist(), strict=True))
    return needed[math.ceil(recall * len(needed)) - 1]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97, sample_rows: int = 50_000, leaf_rows: int = 256, calibration_rows: int = 200, task_rows: int = 8_192
) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``(query_id, rank, vec_id, score)``, by Euclidean distance.

    ``vectors`` holds ``(vec_id, embedding)``; rows for which ``is_query`` holds are queries and never find their own id.
    The tree is fitted on ``sample_rows`` vectors at most, drawn by a hash of the id, and leaves are meant to hold
    ``leaf_rows`` vectors each, as far as the sample allows. A query goes on beyond the calibrated number of leaves until
    these hold more than ``k`` vectors. See :func:`usable` for vectors that take no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    good = usable(vectors)
    drawn = F.xxhash64("vec_id", F.lit("sample"))
    sample = good.orderBy(drawn, "vec_id").limit(sample_rows).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = good.count()
    tree = fit_tree(np.array([r.x for r in sample]), max(16, leaf_rows * len(sample) // rows))
    asked = [(r.vec_id, np.array(r.x)) for r in good.where(is_query).orderBy(drawn, "vec_id").limit(calibration_rows).collect()]
    wide = calibrate(good, tree, asked, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf(x: pd.Series) -> pd.Series:
        return pd.Series(shared.value.leaf_of(np.stack(x)) if len(x) else [], dtype="int32")

    stored = good.withColumn("leaf", leaf("x"))
    sizes = {r.leaf: r["count"] for r in stored.groupBy("leaf").count().collect()}

    group = _grouped(sizes, task_rows)

    @F.pandas_udf("array<struct<group: int, leaves: array<int>>>")
    def visited(x: pd.Series) -> pd.Series:
        found = []
        for query in x:
            leaves: dict[int, list[int]] = {}
            for opened in _opened(shared.value, np.asarray(query), sizes, wide, k):
                leaves.setdefault(group[opened], []).append(opened)
            found.append([{"group": g, "leaves": members} for g, members in leaves.items()])
        return pd.Series(found, dtype=object)

    asking = good.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("x").alias("query"), F.inline(visited("x")))
    busy = {r.group: r["count"] for r in asking.groupBy("group").count().collect()}
    split = lambda n: max(1, math.ceil(n / task_rows))
    plan = [(leaf, g, split(sizes[leaf]), split(busy[g])) for leaf, g in group.items() if g in busy]
    plan = spark.createDataFrame(plan, "leaf int, group int, parts int, batches int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    left = stored.join(F.broadcast(plan), "leaf").select("vec_id", "x", "leaf", "group", dealt("vec_id", "parts").alias("part"), every("batches").alias("batch"))
    groups = F.broadcast(plan.groupBy("group").agg(F.max("parts").alias("parts"), F.max("batches").alias("batches")))
    right = asking.join(groups, "group").select("query_id", "query", "leaves", "group", every("parts").alias("part"), dealt("query_id", "batches").alias("batch"))

    def search(here: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(here) and len(asked):
            ids, x, leaf = here.vec_id.to_numpy(), np.stack(here.x), here.leaf.to_numpy()
            for query_id, query, leaves in zip(asked.query_id.tolist(), asked["query"], asked.leaves, strict=True):
                inside = np.isin(leaf, leaves)
                found += nearest_in(ids[inside], x[inside], query_id, query, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ("group", "part", "batch")
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    return _best(met, k).select("query_id", "rank", "vec_id", "score")


def _grouped(sizes: dict[int, int], task_rows: int) -> dict[int, int]:
    """Put leaves that follow each other in the tree into groups of about ``task_rows`` vectors; a larger leaf is alone."""
    group, number, rows = {}, 0, 0
    for leaf in sorted(sizes):
        if rows and rows + sizes[leaf] > task_rows:
            number, rows = number + 1, 0
        group[leaf] = number
        rows += sizes[leaf]
    return group


def _opened(tree: Tree, query: np.ndarray, sizes: dict[int, int], wide: int, k: int) -> list[int]:
    """The leaves to search: ``wide`` of them, and more until they hold more than ``k`` vectors."""
    found, rows = [], 0
    for i, leaf in enumerate(tree.visits(query)):
        if i >= wide and rows > k:
            break
        if leaf in sizes:
            found.append(leaf)
            rows += sizes[leaf]
    return found
