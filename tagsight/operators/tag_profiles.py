"""What the classifier sees on the photos with a tag: sums of scores, tags that look alike, and tags that fit a photo.

Scores are summed by tag, or by pair of tags, in blocks of categories. All partial sums of a block meet in few tasks, and what
comes out is bounded by the vocabulary and the classifier's categories, however many photos there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsight.functions.arrays import N_CATEGORIES
from tagsight.session import ship_package

BLOCK = 28
# Tasks that first add up one block. Each may have a sum for every pair of tags, so more of them mean more to shuffle.
SPREAD = 4
ALL = -1  # stands for all items, whatever their tags
# Chances and scores are whole numbers of this size while they are added up, so that no order of sums changes a result.
UNIT = 1 << 20
# A category counts as if so many more photos had the usual tags.
DOUBT = 1.0


def score_sums(items: DataFrame, keys: Column, values: Column, width: int = N_CATEGORIES) -> DataFrame:
    """(key, first, n, sums): for each of the items' ``keys`` the sum of their ``values``, in blocks that begin at ``first``.

    ``keys`` come from ``tag_ids``. An item's pairs of tags are many more than its tags, so keys are made where they are counted.
    """
    starts = F.array(*[F.lit(i) for i in range(0, width, BLOCK)])
    blocks = F.transform(starts, lambda at: F.struct(at.alias("first"), F.slice("_values", at + 1, BLOCK).alias("part")))
    dealt = items.select("item_id", "tag_ids", values.alias("_values")).select("item_id", "tag_ids", F.inline(blocks))
    # with a fixed number of tasks, none gets several blocks and the sums of them all
    dealt = dealt.repartition(-(-width // BLOCK) * SPREAD, "first", F.pmod(F.xxhash64("item_id"), F.lit(SPREAD)))
    sums = [F.sum(F.try_element_at("part", F.lit(i + 1))) for i in range(BLOCK)]
    return dealt.select("first", "part", F.explode(keys).alias("key")).groupBy("key", "first").agg(
        F.count("*").alias("n"), F.array_compact(F.array(*sums)).alias("sums")
    )


def _matrix(rows: pd.DataFrame, place: pd.Series, width: int = N_CATEGORIES) -> tuple[np.ndarray, np.ndarray]:
    """Counts and sums of the tags in ``rows``, in the order of ``place``."""
    counts, sums = np.zeros(len(place)), np.zeros((len(place), width))
    for at, first, n, part in zip(place[rows.tag_id], rows["first"], rows.n, rows.sums, strict=True):
        counts[at], sums[at, first : first + len(part)] = n, part
    return counts, sums


def tag_pair_sums(items: DataFrame, usual: list[int]) -> DataFrame:
    """(a, b, first, n, sums) of the items with both tags, a <= b, for pairs of ``usual`` tags; (ALL, ALL) covers all items."""
    tags = F.array_sort(F.array_intersect("tag_ids", F.array(*map(F.lit, usual)).cast("array<int>")))
    rows = items.withColumn("tag_ids", tags)
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    onward = lambda a, i: F.transform(F.slice("tag_ids", i + 1, F.size("tag_ids")), lambda b: pair(a, b))
    pairs = F.concat(F.array(pair(F.lit(ALL), F.lit(ALL))), F.flatten(F.transform("tag_ids", onward)))
    return score_sums(rows, pairs, F.col("probabilities")).select("key.*", "first", "n", "sums")


def alike_tags(pair_sums: DataFrame, k: int = 5, min_items: int = 3) -> DataFrame:
    """(tag_id, rank, synonym_id, similarity, n_both): the ``k`` tags whose photos look most like those of a tag.

    Two tags are compared over the items that have just one of them, more than ``min_items`` on each side, by the cosine of
    their mean scores less the mean of all items. ``pair_sums`` is a written table (see :func:`tag_pair_sums`). One task
    compares one tag with all others; it holds a few matrices of vocabulary x categories.
    """
    ship_package(pair_sums.sparkSession)
    single = pair_sums.where("a = b").select(F.col("a").alias("tag_id"), "first", "n", "sums").toPandas()
    ids = np.unique(single.tag_id)
    counts, sums = _matrix(single, pd.Series(range(len(ids)), ids))
    overall = sums[0] / counts[0] if len(ids) else None
    shared = pair_sums.sparkSession.sparkContext.broadcast((ids[1:], counts[1:], sums[1:], overall))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, counts, sums, overall = shared.value
        place = pd.Series(range(len(ids)), ids)
        tag = rows.a.iloc[0]
        own = place[tag]
        both, common = _matrix(rows.rename(columns={"b": "tag_id"}), place)
        mine, theirs = counts[own] - both, counts - both
        at = np.flatnonzero((mine > min_items) & (theirs > min_items) & (ids != tag))
        left = (sums[own] - common[at]) / mine[at, None] - overall
        right = (sums[at] - common[at]) / theirs[at, None] - overall
        flat = (np.abs(left).max(1, initial=0) <= 1e-12) | (np.abs(right).max(1, initial=0) <= 1e-12)
        lengths = np.sqrt((left * left).sum(1) * (right * right).sum(1))
        similar = np.where(flat, 0.0, (left * right).sum(1) / np.where(flat, 1.0, lengths)).round(6) + 0.0
        best = np.lexsort((ids[at], -similar))[:k]
        return pd.DataFrame({
            "tag_id": tag, "rank": range(1, len(best) + 1), "synonym_id": ids[at][best],
            "similarity": similar[best], "n_both": both[at][best].astype("int64"),
        })

    known = pair_sums.where(F.col("a") != ALL)
    turned = known.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"), "first", "n", "sums")
    schema = "tag_id int, rank int, synonym_id int, similarity double, n_both long"
    return known.unionByName(turned).groupBy("a").applyInPandas(compare, schema)


@dataclass
class TagGuesser:
    """How often photos of each category have each tag: ``chances`` by category and tag, and ``usual`` over all photos.

    ``tag_ids`` are the tags that the learned photos have, and both tables hold whole numbers of 1 / UNIT.
    """

    tag_ids: np.ndarray
    usual: np.ndarray
    chances: np.ndarray

    def guess(self, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` likeliest tags for each row of scores and their chances; equal chances put the lower tag id first."""
        weights = np.rint(np.clip(scores, 0, 1) * UNIT)
        # all products and sums are whole numbers that doubles hold exactly; usual tags decide if there is no score at all
        likely = weights @ self.chances + self.usual
        best = np.argsort(-likely, axis=1, kind="stable")[:, :k]
        return self.tag_ids[best], np.take_along_axis(likely, best, 1) / (weights.sum(1, keepdims=True) + 1) / UNIT


def fit_guesser(items: DataFrame) -> TagGuesser:
    """Learn from ``items`` (item_id, tag_ids, probabilities) with distinct tags; the same items always give the same model."""
    keys = F.concat(F.array(F.lit(ALL)), F.col("tag_ids"))
    clipped = lambda p: F.least(F.greatest(p.cast("double"), F.lit(0.0)), F.lit(1.0))
    weights = F.transform("probabilities", lambda p: F.rint(clipped(p) * UNIT).cast("long"))
    rows = score_sums(items, keys, weights).withColumnRenamed("key", "tag_id").toPandas()
    ids = np.unique(rows.tag_id)
    if not len(ids):
        return TagGuesser(np.zeros(0, int), np.zeros(0), np.zeros((N_CATEGORIES, 0)))
    counts, sums = _matrix(rows, pd.Series(range(len(ids)), ids))
    usual = counts[1:] / counts[0]
    chances = (sums[1:] / UNIT + DOUBT * usual[:, None]) / (sums[0] / UNIT + DOUBT)
    return TagGuesser(ids[1:].astype(int), np.rint(usual * UNIT), np.rint(chances.T * UNIT))


def guess_tags(items: DataFrame, model: TagGuesser, k: int = 5) -> Column:
    """An array of ``(tag_id, score)`` for each item's ``probabilities``, the likeliest first."""
    ship_package(items.sparkSession)
    shared = items.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<tag_id: int, score: double>>")
    def apply(scores: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(scores), 1_000):
            tags, chances = shared.value.guess(np.stack(scores.iloc[at : at + 1_000]).astype(float), k)
            found += [[{"tag_id": t, "score": s} for t, s in zip(*row, strict=True)] for row in zip(tags.tolist(), chances.tolist(), strict=True)]
        return pd.Series(found, dtype=object)

    return apply("probabilities")
