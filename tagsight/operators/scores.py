"""Classifier output: validity, the current score of each item, top-k categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsight.functions.arrays import N_CATEGORIES, argmax_struct, top_k_struct, valid_probabilities

TOP_K = 5


def invalid_reason(probabilities: str = "probabilities", width: int = N_CATEGORIES):
    """'null_array', 'wrong_length', 'null_value' or 'nan_value' (first failing test), null if valid."""
    p = F.col(probabilities)
    return (
        F.when(p.isNull(), F.lit("null_array"))
        .when(F.size(p) != width, F.lit("wrong_length"))
        .when(F.exists(p, lambda x: x.isNull()), F.lit("null_value"))
        .when(F.exists(p, lambda x: F.isnan(x)), F.lit("nan_value"))
    )


def current_top_k(class_scores: DataFrame, k: int = TOP_K, width: int = N_CATEGORIES) -> DataFrame:
    """(item_id, model, scored_at, top) for the current valid score of every item.

    The current score is the valid row with the latest scored_at, ties by greatest model. The top-k is
    taken per row before the shuffle, so only k structs per row travel instead of the whole array.
    """
    valid = class_scores.where(valid_probabilities("probabilities", width))
    ranked = valid.select("item_id", "model", "scored_at", top_k_struct("probabilities", k).alias("top"))
    latest = ranked.groupBy("item_id").agg(
        F.max_by(F.struct("model", "scored_at", "top"), F.struct("scored_at", "model")).alias("_v")
    )
    return latest.select("item_id", "_v.model", "_v.scored_at", "_v.top")


def current_probabilities(class_scores: DataFrame, width: int = N_CATEGORIES) -> DataFrame:
    """(item_id, probabilities): the whole current valid score of every item (see :func:`current_top_k`)."""
    valid = class_scores.where(valid_probabilities("probabilities", width))
    return valid.groupBy("item_id").agg(F.max_by("probabilities", F.struct("scored_at", "model")).alias("probabilities"))


def top_k_predictions(class_scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """(item_id, top): the k most probable categories of each item's current score, best first."""
    return current_top_k(class_scores, k).select("item_id", "top")


def explode_predictions(top: DataFrame) -> DataFrame:
    """One row per item and kept category: (item_id, rank, category_id, score), rank 1 is best."""
    rows = top.select("item_id", F.posexplode("top").alias("_pos", "_c"))
    return rows.select(
        "item_id", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_c.category_id"), F.col("_c.score")
    )


def latest_scores(class_scores: DataFrame, width: int = N_CATEGORIES) -> DataFrame:
    """(item_id, model, scored_at, top1, top1_score, n_runs): current valid output and its best category.

    n_runs counts distinct valid (model, scored_at) runs. One shuffle on item_id serves both groupings.
    """
    valid = class_scores.where(valid_probabilities("probabilities", width))
    best = valid.select("item_id", "model", "scored_at", argmax_struct("probabilities").alias("_b"))
    runs = (
        best.repartition("item_id")
        .groupBy("item_id", "model", "scored_at")
        .agg(F.first("_b").alias("_b"))
    )
    latest = runs.groupBy("item_id").agg(
        F.max_by(F.struct("model", "scored_at", "_b"), F.struct("scored_at", "model")).alias("_v"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    return latest.select(
        "item_id",
        "_v.model",
        "_v.scored_at",
        F.col("_v._b.category_id").alias("top1"),
        F.col("_v._b.score").alias("top1_score"),
        "n_runs",
    )


def score_validation(class_scores: DataFrame, width: int = N_CATEGORIES) -> DataFrame:
    """One row per distinct (item_id, model, scored_at): n_values, reason, total and duplicate_rows."""
    checked = class_scores.select(
        "item_id",
        "model",
        "scored_at",
        F.size("probabilities").alias("_n"),
        invalid_reason("probabilities", width).alias("reason"),
        F.aggregate("probabilities", F.lit(0.0), lambda acc, x: acc + x.cast("double")).alias("_total"),
    )
    grouped = checked.groupBy("item_id", "model", "scored_at").agg(
        F.first("_n").alias("_n"),
        F.first("reason").alias("reason"),
        F.first("_total").alias("_total"),
        F.count(F.lit(1)).alias("duplicate_rows"),
    )
    n_values = F.when(F.col("_n") >= 0, F.col("_n").cast("int"))
    total = F.when(F.col("reason").isNull(), F.col("_total"))
    return grouped.select(
        "item_id", "model", "scored_at", n_values.alias("n_values"), "reason", total.alias("total"), "duplicate_rows"
    )


def model_version_agreement(
    class_scores: DataFrame, old: str = "clf-v3", new: str = "clf-v4", width: int = N_CATEGORIES
) -> DataFrame:
    """Compare two classifier versions on items with a valid row under both.

    Per item and model the latest valid row; top1 of each, whether they agree, the overlap of the two
    top-5 sets and the L1 distance between the probability arrays.
    """
    valid = class_scores.where(valid_probabilities("probabilities", width) & F.col("model").isin(old, new))
    latest = valid.groupBy("item_id", "model").agg(
        F.max_by("probabilities", "scored_at").alias("p")
    )
    a = latest.where(F.col("model") == old).select("item_id", F.col("p").alias("pa"))
    b = latest.where(F.col("model") == new).select("item_id", F.col("p").alias("pb"))
    both = a.join(b, "item_id")
    top_a = F.transform(top_k_struct("pa", TOP_K), lambda s: s["category_id"])
    top_b = F.transform(top_k_struct("pb", TOP_K), lambda s: s["category_id"])
    l1 = F.aggregate(
        F.zip_with("pa", "pb", lambda x, y: F.abs(x.cast("double") - y.cast("double"))), F.lit(0.0), lambda s, x: s + x
    )
    t3 = argmax_struct("pa")["category_id"]
    t4 = argmax_struct("pb")["category_id"]
    return both.select(
        "item_id",
        t3.alias("top1_v3"),
        t4.alias("top1_v4"),
        (t3 == t4).alias("same_top1"),
        F.size(F.array_intersect(top_a, top_b)).cast("int").alias("overlap"),
        l1.alias("l1"),
    )
