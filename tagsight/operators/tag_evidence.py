"""How well an item's tags fit each category, judged by all other items.

Naive Bayes over the tags that an item has. It needs only counts: items of each category, and of these the ones with each tag.
An item's own share is taken out of the counts before it is judged, so every item meets a model that was trained without it,
and no model is trained twice. A tag may also be given for no reason, which bounds what one rare tag can say.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsight.session import ship_package

# How often a tag is given for no reason, over all categories together.
STRAY = 0.2
BATCH = 2_000


@dataclass
class TagEvidence:
    """Counts as matrices; both sides are bounded by the classifier's categories and the vocabulary."""

    categories: np.ndarray
    items: np.ndarray
    with_tag: np.ndarray

    def judge(self, labels: np.ndarray, tags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each item's probability for its own label, and the most likely category."""
        stray, own = STRAY / len(self.categories), np.searchsorted(self.categories, labels)
        usual = np.log(self.with_tag / self.items[:, None] + stray)
        logits = np.tile(np.log(self.items), (len(labels), 1))
        for i, (label, held) in enumerate(zip(own, tags, strict=True)):
            logits[i] += usual[:, held].sum(1)
            others = self.items[label] - 1
            logits[i, label] = np.log(others) + np.log((self.with_tag[label, held] - 1) / others + stray).sum()
        chances = np.exp(logits - logits.max(1, keepdims=True))
        chances /= chances.sum(1, keepdims=True)
        # the last digits depend on the order of sums
        chances = chances.round(12)
        return chances[np.arange(len(own)), own], self.categories[chances.argmax(1)]


def count_evidence(items: DataFrame, vocabulary_size: int) -> TagEvidence:
    """Counts over ``items`` (category_id, tag_ids), whose tags are distinct. At most categories x vocabulary rows are collected."""
    sizes = items.groupBy("category_id").agg(F.count("*").alias("n")).orderBy("category_id").toPandas()
    pairs = items.select("category_id", F.explode("tag_ids").alias("tag_id")).groupBy("category_id", "tag_id").agg(F.count("*").alias("n")).toPandas()
    categories, with_tag = sizes.category_id.to_numpy("int64"), np.zeros((len(sizes), vocabulary_size))
    with_tag[np.searchsorted(categories, pairs.category_id), pairs.tag_id.to_numpy("int64")] = pairs.n
    return TagEvidence(categories, sizes.n.to_numpy("float64"), with_tag)


def judge_labels(items: DataFrame, evidence: TagEvidence) -> DataFrame:
    """(item_id, category_id, probability, suggested) for the items that were counted; each category needs two of them."""
    ship_package(items.sparkSession)
    shared = items.sparkSession.sparkContext.broadcast(evidence)

    @F.pandas_udf("probability double, suggested int")
    def judged(labels: pd.Series, tags: pd.Series) -> pd.DataFrame:
        found = [np.zeros((2, 0))]
        for at in range(0, len(labels), BATCH):
            some = slice(at, at + BATCH)
            found.append(np.stack(shared.value.judge(labels.iloc[some].to_numpy(), [np.asarray(t, int) for t in tags.iloc[some]])))
        probability, suggested = np.concatenate(found, axis=1)
        return pd.DataFrame({"probability": probability, "suggested": suggested.astype("int32")})

    return items.select("item_id", "category_id", judged("category_id", "tag_ids").alias("j")).select("item_id", "category_id", "j.*")
