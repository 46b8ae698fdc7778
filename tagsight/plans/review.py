"""Photos whose tags contradict what the classifier sees, for people to check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.operators.associations import CATEGORY_TO_TAGS_MIN_SCORE
from tagsight.operators.tag_evidence import count_evidence, judge_labels
from tagsight.plans.catalog import Catalog
from tagsight.plans.tables import write_numbered, write_table
from tagsight.session import work_path


def doubtful_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_items: int = 3) -> DataFrame:
    """(item_id, category_id, probability, suggested, rank): confidently scored photos, the most doubtful first.

    ``probability`` says how likely the photo's category is by its tags, judged by all other photos, and ``suggested`` is the
    likeliest category. Categories with at most ``min_items`` photos are left out. The list is written below ``out_dir``.
    """
    out, cat = out_dir or work_path(spark, "doubtful_scores"), Catalog(spark, data_dir)
    best = F.col("top")[0]
    items = cat.scored.dropDuplicates(["item_id"]).where(best["score"] > CATEGORY_TO_TAGS_MIN_SCORE)
    items = items.select("item_id", best["category_id"].alias("category_id"), F.array_distinct("tag_ids").alias("tag_ids"))
    items = write_table(items, f"{out}/items")
    usual = items.groupBy("category_id").agg(F.count("*").alias("n")).where(F.col("n") > max(1, min_items))
    items = items.join(F.broadcast(usual), "category_id", "left_semi")
    judged = judge_labels(items, count_evidence(items, cat.vocabulary_size))
    return write_numbered(judged, ["probability", "item_id"], f"{out}/review")
