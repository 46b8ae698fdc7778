"""Sets of tags that together point to a category."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = "tag_ids array<int>, category_id int, n_both bigint, n_set bigint, confidence double"


def tag_set_rules(
    baskets: DataFrame, min_support: int = 3, min_share: float = 0.001, min_confidence: float = 0.5
) -> DataFrame:
    """(tag_ids, category_id, n_both, n_set, confidence) for sets of two or more tags.

    ``baskets`` has each item's distinct ``tag_ids`` and ``category_ids``. ``n_set`` items have all the tags, and
    ``n_both`` of them the category too: more than ``min_support`` items and at least ``min_share`` of all. Frequent sets
    are mined once over tags and categories together. A set is at least as frequent as with a category added, so both
    counts are among them. Without items there are no rules.
    """
    n_items = baskets.count()
    if n_items == 0:
        return baskets.sparkSession.createDataFrame([], RULES)
    least = max(min_support + 1, math.ceil(Fraction(str(min_share)) * n_items))
    # Categories are numbered below zero, apart from the tags. Half an item keeps rounding from raising the limit.
    entries = F.concat("tag_ids", F.transform("category_ids", lambda c: -c - 1)).alias("items")
    found = FPGrowth(minSupport=min(1.0, (least - 0.5) / n_items)).fit(baskets.select(entries)).freqItemsets
    split = found.select(
        F.array_sort(F.filter("items", lambda x: x >= 0)).alias("tag_ids"),
        F.filter("items", lambda x: x < 0).alias("categories"),
        "freq",
    ).where(F.size("tag_ids") > 1)
    sets = split.where(F.size("categories") == 0).select("tag_ids", F.col("freq").alias("n_set"))
    both = split.where((F.size("categories") == 1) & (F.col("freq") >= least))
    both = both.select("tag_ids", (-F.col("categories")[0] - 1).alias("category_id"), F.col("freq").alias("n_both"))
    rules = both.join(sets, "tag_ids").withColumn("confidence", F.col("n_both") / F.col("n_set"))
    return rules.where(F.col("confidence") > min_confidence).select("tag_ids", "category_id", "n_both", "n_set", "confidence")
