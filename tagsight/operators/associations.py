"""Tag/category associations of scored items, in long form and as lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsight.operators.votes import elected

# Default score cuts: categories seen with tags, and tags seen with categories.
CATEGORY_TO_TAGS_MIN_SCORE = 0.5
TAG_TO_CATEGORIES_MIN_SCORE = 0.2
MIN_PAIRS = 1


def tag_category_pairs(scored: DataFrame, min_score: float | None = None) -> DataFrame:
    """(item_id, tag_pos, tag_id, category_id, score): every tag occurrence crossed with every kept category.

    The cut (score strictly above ``min_score``) is applied to the categories before they are crossed
    with the tags, so discarded pairs are never built. Work stays inside each item's row: no join.
    """
    cats = scored.select("item_id", "tag_ids", F.inline("top"))
    if min_score is not None:
        cats = cats.where(F.col("score") > F.lit(float(min_score)))
    pairs = cats.select("item_id", "category_id", "score", F.posexplode("tag_ids").alias("tag_pos", "tag_id"))
    return pairs.select(
        "item_id", F.col("tag_pos").cast("int").alias("tag_pos"), "tag_id", "category_id", "score"
    )


def confident_pairs(pairs: DataFrame, min_score: float = CATEGORY_TO_TAGS_MIN_SCORE) -> DataFrame:
    """Pairs whose score is strictly above the cut, compared in double precision."""
    return pairs.where(F.col("score") > F.lit(float(min_score)))


def _lists(pairs: DataFrame, key: str, member: str, min_pairs: int) -> DataFrame:
    # One list per key, sorted by (member, score), repeats kept. collect_list combines map-side;
    # for keys too hot for one row, use the long form of the pairs instead.
    grouped = pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.array_sort(F.collect_list(F.struct(member, "score"))).alias("pairs"),
    )
    return grouped.where(F.col("n_pairs") > min_pairs)


def category_tags(pairs: DataFrame, min_score: float = CATEGORY_TO_TAGS_MIN_SCORE, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """(category_id, n_pairs, pairs): the tags seen with each category above the cut."""
    return _lists(confident_pairs(pairs, min_score), "category_id", "tag_id", min_pairs)


def tag_categories(pairs: DataFrame, min_score: float = TAG_TO_CATEGORIES_MIN_SCORE, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """(tag_id, n_pairs, pairs): the categories seen with each tag above the cut."""
    return _lists(confident_pairs(pairs, min_score), "tag_id", "category_id", min_pairs)


def pairs_of_frequent_keys(pairs: DataFrame, key: str, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Long form of the lists: the pairs of keys with more than ``min_pairs`` pairs, one row per pair.

    The per-key counts are combined map-side, so no key is ever gathered into one row or task.
    """
    counts = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n_pairs")).where(F.col("n_pairs") > min_pairs)
    return pairs.join(counts, key, "left_semi")


def frequent_categories(top: DataFrame, min_support: int = 3) -> DataFrame:
    """(category_id, n): categories in more than ``min_support`` items' top lists, at any score."""
    cats = top.select(F.explode("top").alias("c")).select("c.category_id")
    counts = cats.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > min_support)


def tag_category_lift(scored: DataFrame, min_score: float = CATEGORY_TO_TAGS_MIN_SCORE, min_items: int = 2) -> DataFrame:
    """Support, confidence and lift of (tag, confident category), each item counted once per tag and category."""
    item_tags = scored.select("item_id", F.explode(F.array_distinct("tag_ids")).alias("tag_id"))
    item_cats = (
        scored.select("item_id", F.inline("top"))
        .where(F.col("score") > F.lit(float(min_score)))
        .select("item_id", "category_id")
        .distinct()
    )
    n_items = scored.select(F.count(F.lit(1))).scalar()
    n_t = item_tags.groupBy("tag_id").agg(F.count(F.lit(1)).alias("n_t"))
    n_c = item_cats.groupBy("category_id").agg(F.count(F.lit(1)).alias("n_c"))
    both = (
        scored.select(
            "item_id",
            F.array_distinct("tag_ids").alias("tags"),
            F.array_distinct(
                F.transform(F.filter("top", lambda c: c["score"] > F.lit(float(min_score))), lambda c: c["category_id"])
            ).alias("cats"),
        )
        .select("tags", F.explode("cats").alias("category_id"))
        .select(F.explode("tags").alias("tag_id"), "category_id")
        .groupBy("tag_id", "category_id")
        .agg(F.count(F.lit(1)).alias("n_tc"))
        .where(F.col("n_tc") >= min_items)
    )
    out = both.join(n_t, "tag_id").join(F.broadcast(n_c), "category_id")
    return out.select(
        "tag_id",
        "category_id",
        "n_tc",
        "n_t",
        "n_c",
        (F.col("n_tc") / F.col("n_t")).cast("double").alias("confidence"),
        (F.col("n_tc") * n_items / (F.col("n_t") * F.col("n_c"))).cast("double").alias("lift"),
    )


def top_tags_per_category(confident: DataFrame, vocabulary: DataFrame, k: int = 10) -> DataFrame:
    """(category_id, rank, tag_id, tag, n_pairs): the k tags most often paired with each category."""
    counts = confident.groupBy("category_id", "tag_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    w = Window.partitionBy("category_id").orderBy(F.desc("n_pairs"), F.asc("tag_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    vocab = F.broadcast(vocabulary.select("tag_id", "tag"))
    return ranked.join(vocab, "tag_id", "left").select("category_id", "rank", "tag_id", "tag", "n_pairs")


def tag_specificity(pairs: DataFrame, min_score: float = TAG_TO_CATEGORIES_MIN_SCORE) -> DataFrame:
    """(tag_id, n_pairs, n_categories, entropy, top_category): how concentrated a tag's categories are."""
    counts = confident_pairs(pairs, min_score).groupBy("tag_id", "category_id").agg(F.count(F.lit(1)).alias("c"))
    totals = Window.partitionBy("tag_id")
    with_p = counts.withColumn("total", F.sum("c").over(totals)).withColumn("p", F.col("c") / F.col("total"))
    out = with_p.groupBy("tag_id").agg(
        F.first("total").alias("n_pairs"),
        F.count(F.lit(1)).alias("n_categories"),
        F.sum(-F.col("p") * F.log(F.col("p"))).alias("entropy"),
        F.max(F.struct(F.col("c"), (-F.col("category_id")).alias("neg_id"))).alias("_best"),
    )
    entropy = F.when(F.col("n_categories") == 1, F.lit(0.0)).otherwise(F.col("entropy"))
    return out.select(
        "tag_id",
        F.col("n_pairs").cast("long"),
        "n_categories",
        entropy.cast("double").alias("entropy"),
        (-F.col("_best.neg_id")).cast("int").alias("top_category"),
    )


def association_weights(confident: DataFrame) -> DataFrame:
    """(category_id, tag_id, w): the number of confident pairs of each category and tag."""
    return confident.groupBy("category_id", "tag_id").agg(F.count(F.lit(1)).alias("w"))


def tag_suggestions(scored: DataFrame, weights: DataFrame, min_score: float = CATEGORY_TO_TAGS_MIN_SCORE, k: int = 5) -> DataFrame:
    """(item_id, rank, tag_id, score): tags that go with an item's confident categories and it lacks.

    Each confident category votes for its tags with its score times their weights.
    """
    cats = scored.select("item_id", F.col("tag_ids").alias("barred"), F.inline("top")).where(F.col("score") > F.lit(float(min_score)))
    voters = cats.select("item_id", F.col("category_id").alias("voter"), F.col("score").alias("weight"), "barred")
    found = elected(voters, weights.select(F.col("category_id").alias("voter"), F.col("tag_id").alias("choice"), F.col("w").alias("v")), k)
    return found.select("item_id", "rank", F.col("choice").alias("tag_id"), "score")


def tag_votes(pairs: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """(tag_id, category_id, v): the summed scores of each tag and category, for tags with more than ``min_pairs`` pairs."""
    sums = pairs.groupBy("tag_id", "category_id").agg(F.sum("score").alias("v"), F.count("*").alias("n"))
    listed = sums.withColumn("n_pairs", F.sum("n").over(Window.partitionBy("tag_id"))).where(F.col("n_pairs") > min_pairs)
    return listed.select("tag_id", "category_id", "v")


def category_from_tags(encoded: DataFrame, votes: DataFrame, actual: DataFrame) -> DataFrame:
    """(item_id, guessed, votes, actual_top1): the category an item's tags vote for.

    Every tag occurrence votes with its tag's row of ``votes`` for each category.
    """
    voters = encoded.select("item_id", F.explode("tag_ids").alias("voter"), F.lit(1.0).alias("weight"))
    best = elected(voters, votes.select(F.col("tag_id").alias("voter"), F.col("category_id").alias("choice"), "v"))
    guessed = best.select("item_id", F.col("choice").alias("guessed"), F.col("score").alias("votes"))
    return guessed.join(actual.select("item_id", F.col("top1").alias("actual_top1")), "item_id", "left")


def category_cooccurrence(top: DataFrame, min_score: float = TAG_TO_CATEGORIES_MIN_SCORE) -> DataFrame:
    """(category_a, category_b, n_items, both_confident): pairs of categories sharing an item's top list."""
    cats = top.select("item_id", F.explode("top").alias("a"), "top")
    pairs = cats.select(
        F.col("a.category_id").alias("category_a"),
        F.col("a.score").alias("sa"),
        F.explode(F.filter("top", lambda c: c["category_id"] > F.col("a.category_id"))).alias("b"),
    )
    both = (F.col("sa") > min_score) & (F.col("b.score") > min_score)
    return pairs.groupBy("category_a", F.col("b.category_id").alias("category_b")).agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(both.cast("long")).alias("both_confident")
    )
