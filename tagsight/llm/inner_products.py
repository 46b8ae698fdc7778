"""Exact top-k search by integer inner product, block by block.

Vectors are lists of integer weights, one for each term. Similar ones are put next to each other, and ranges of
them form blocks, which store their weights term by term (a forward index) and each term's largest and smallest
weight. These bound the best score a query can reach in a block. A query takes the blocks in the order of their
bounds and stops when the next bound lies below its k-th score, so the result is exact.

Blocks are dealt to groups, and each group meets the queries in batches of bounded size. The best of all groups give
the result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsight.session import ship_package

BLOCK = 128
# Doubles multiply faster than whole numbers and are exact up to here.
EXACT_IN_DOUBLES = 2**53


def integer_weights(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, weights)``: floor(scale * x) of every component; vectors that are null or not finite are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull()).where(~bad)
    return whole.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("weights"))


def _ordered(weights: np.ndarray) -> np.ndarray:
    """An order that puts vectors with the same strongest terms next to each other."""
    strongest = np.argsort(-np.abs(weights), axis=1, kind="stable")[:, :3]
    signs = np.take_along_axis(weights, strongest, 1) < 0
    return np.lexsort((strongest * 2 + signs).T[::-1])


def best_in_group(ids: np.ndarray, weights: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Each query's ``k`` best ``(query, vector, score)`` of a group, ties to the smaller id."""
    order = _ordered(weights)
    ids, weights = ids[order], weights[order]
    firsts = np.arange(0, len(ids), BLOCK)
    most, least = np.maximum.reduceat(weights, firsts), np.minimum.reduceat(weights, firsts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    found = []
    for query_id, query, bound in zip(query_ids.tolist(), queries, bounds, strict=True):
        best_scores, best_ids = np.zeros(0, weights.dtype), np.zeros(0, np.int64)
        for block in np.argsort(-bound, kind="stable"):
            if len(best_ids) == k and bound[block] < best_scores[-1]:
                break
            rows = slice(firsts[block], firsts[block] + BLOCK)
            own = ids[rows] != query_id
            scores = np.append(best_scores, (weights[rows] @ query)[own])
            among = np.append(best_ids, ids[rows][own])
            top = np.lexsort((among, -scores))[:k]
            best_scores, best_ids = scores[top], among[top]
        found += [(query_id, v, int(s)) for v, s in zip(best_ids.tolist(), best_scores.tolist(), strict=True)]
    return found


def top_products(vectors: DataFrame, queries: DataFrame, k: int, group_rows: int = 16_384, query_rows: int = 8_192) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: ``(query_id, rank, vec_id, score)``.

    Both tables hold ``(vec_id, weights)``; a query never finds the row with its own id. A task holds about
    ``group_rows`` vectors and ``query_rows`` queries, whatever the tables' sizes. Vectors whose length differs from a
    query's are no candidates. Ids are taken as unique; of a repeated id, every row counts.
    Scores are exact as long as they fit 64 bits.
    """
    ship_package(vectors.sparkSession)
    sizes = vectors.select(F.count("*").alias("n")).crossJoin(queries.select(F.count("*").alias("q"))).first()
    groups, batches = max(1, math.ceil(sizes.n / group_rows)), max(1, math.ceil(sizes.q / query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "weights"), F.lit(n)).cast("int")
    width = F.size("weights").alias("width")
    stored = vectors.select("vec_id", "weights", width, dealt(groups).alias("g"), every(batches).alias("b"))
    asked = queries.select("vec_id", "weights", width, every(groups).alias("g"), dealt(batches).alias("b"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            weights, asked = np.stack(left.weights), np.stack(right.weights)
            largest = lambda a: max(int(a.max(initial=0)), -int(a.min(initial=0)))
            if largest(weights) * largest(asked) * weights.shape[1] <= EXACT_IN_DOUBLES:
                weights, asked = weights.astype(float), asked.astype(float)
            rows = best_in_group(left.vec_id.to_numpy(), weights, right.vec_id.to_numpy(), asked, k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ("g", "b", "width")
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The best inner products of all vectors with those whose id is a multiple of ``every``."""
    weights = integer_weights(vectors)
    return top_products(weights, weights.where(F.col("vec_id") % every == 0), k)
