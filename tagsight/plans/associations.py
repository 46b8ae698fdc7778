"""Queries relating tags to predicted categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.operators import associations as assoc
from tagsight.operators.rules import tag_set_rules as mine_rules
from tagsight.plans.catalog import Catalog
from tagsight.plans.tables import write_table
from tagsight.session import work_path


def tag_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored photo's known tags crossed with its top five categories."""
    return Catalog(spark, data_dir).pairs


def confident_pairs(spark: SparkSession, data_dir: str, min_score: float = assoc.CATEGORY_TO_TAGS_MIN_SCORE) -> DataFrame:
    """Tag/category pairs whose category score is strictly above ``min_score``."""
    return assoc.tag_category_pairs(Catalog(spark, data_dir).scored, min_score)


def category_tags(
    spark: SparkSession, data_dir: str, min_score: float = assoc.CATEGORY_TO_TAGS_MIN_SCORE, min_pairs: int = assoc.MIN_PAIRS
) -> DataFrame:
    """For each category, the (tag_id, score) pairs seen with it above the cut."""
    pairs = assoc.tag_category_pairs(Catalog(spark, data_dir).scored, min_score)
    return assoc.category_tags(pairs, min_score, min_pairs)


def tag_categories(
    spark: SparkSession, data_dir: str, min_score: float = assoc.TAG_TO_CATEGORIES_MIN_SCORE, min_pairs: int = assoc.MIN_PAIRS
) -> DataFrame:
    """For each tag, the (category_id, score) pairs seen with it above the cut."""
    pairs = assoc.tag_category_pairs(Catalog(spark, data_dir).scored, min_score)
    return assoc.tag_categories(pairs, min_score, min_pairs)


def frequent_categories(spark: SparkSession, data_dir: str, min_support: int = 3) -> DataFrame:
    """Categories in more than ``min_support`` scored items' top five."""
    return assoc.frequent_categories(Catalog(spark, data_dir).scored, min_support)


def tag_category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift of each tag with each confidently predicted category."""
    return assoc.tag_category_lift(Catalog(spark, data_dir).scored)


def top_tags_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k tags most often paired with each confidently predicted category."""
    cat = Catalog(spark, data_dir)
    confident = assoc.tag_category_pairs(cat.scored, assoc.CATEGORY_TO_TAGS_MIN_SCORE)
    return assoc.top_tags_per_category(confident, cat.vocabulary, k)


def tag_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of each tag's category distribution above the 0.2 cut."""
    pairs = assoc.tag_category_pairs(Catalog(spark, data_dir).scored, assoc.TAG_TO_CATEGORIES_MIN_SCORE)
    return assoc.tag_specificity(pairs)


def tag_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Tags suggested for each scored photo from the tags that go with its confident categories."""
    cat = Catalog(spark, data_dir)
    confident = assoc.tag_category_pairs(cat.scored, assoc.CATEGORY_TO_TAGS_MIN_SCORE)
    listed = assoc.pairs_of_frequent_keys(confident, "category_id", assoc.MIN_PAIRS)
    weights = assoc.association_weights(listed)
    return assoc.tag_suggestions(cat.scored, weights, assoc.CATEGORY_TO_TAGS_MIN_SCORE, k)


def category_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagged photo's category guessed from its tags alone via the tag-to-categories lists."""
    from tagsight.operators.scores import latest_scores

    cat = Catalog(spark, data_dir)
    pairs = assoc.tag_category_pairs(cat.scored, assoc.TAG_TO_CATEGORIES_MIN_SCORE)
    return assoc.category_from_tags(cat.encoded, assoc.tag_votes(pairs), latest_scores(cat.class_scores))


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories sharing a scored photo's top five."""
    return assoc.category_cooccurrence(Catalog(spark, data_dir).top)


def category_tag_pairs_long(
    spark: SparkSession, data_dir: str, min_score: float = assoc.CATEGORY_TO_TAGS_MIN_SCORE, min_pairs: int = assoc.MIN_PAIRS
) -> DataFrame:
    """The pairs behind ``category_tags`` in long form: (category_id, tag_id, score, item_id, tag_pos).

    Same content as the lists, one row per pair, for categories with more than ``min_pairs`` pairs;
    no category is ever gathered into a single row, however hot it is.
    """
    pairs = assoc.tag_category_pairs(Catalog(spark, data_dir).scored, min_score)
    listed = assoc.pairs_of_frequent_keys(pairs, "category_id", min_pairs)
    return listed.select("category_id", "tag_id", "score", "item_id", "tag_pos")


def tag_category_pairs_long(
    spark: SparkSession, data_dir: str, min_score: float = assoc.TAG_TO_CATEGORIES_MIN_SCORE, min_pairs: int = assoc.MIN_PAIRS
) -> DataFrame:
    """The pairs behind ``tag_categories`` in long form: (tag_id, category_id, score, item_id, tag_pos).

    Same content as the lists, one row per pair, for tags with more than ``min_pairs`` pairs; a tag on a
    third of all photos stays spread over many rows and tasks.
    """
    pairs = assoc.tag_category_pairs(Catalog(spark, data_dir).scored, min_score)
    listed = assoc.pairs_of_frequent_keys(pairs, "tag_id", min_pairs)
    return listed.select("tag_id", "category_id", "score", "item_id", "tag_pos")


def tag_set_rules(
    spark: SparkSession, data_dir: str, min_support: int = 3, min_share: float = 0.001, min_confidence: float = 0.5
) -> DataFrame:
    """Sets of tags that together point to a category scoring above 0.2 on most of their photos."""
    seen = F.filter("top", lambda c: c["score"] > assoc.TAG_TO_CATEGORIES_MIN_SCORE)
    baskets = Catalog(spark, data_dir).scored.dropDuplicates(["item_id"]).select(
        F.array_distinct("tag_ids").alias("tag_ids"), F.transform(seen, lambda c: c["category_id"]).alias("category_ids")
    )
    baskets = write_table(baskets, f"{work_path(spark, 'tag_set_rules')}/baskets")  # mining reads them several times
    return mine_rules(baskets, min_support, min_share, min_confidence)
