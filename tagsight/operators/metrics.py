"""Areas under the ROC and precision-recall curves, for many groups at once.

Curve points are the distinct scores, descending; at each, the rows with score >= threshold count
as predicted positive. Both areas are trapezoid sums over those points, computed from the cumulative
positives and negatives above every distinct score.

The cumulative sums are distributed: the per-score counts are range-partitioned by (group, score),
each range sums its own rows, and the ranges' totals (one row per range and group) give each range
its offset. No group is ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsight.session import checkpoint_dir


def score_counts(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """(groups..., score, pos, neg): labelled rows collapsed to one row per distinct score."""
    return df.groupBy(*groups, F.col(score).cast("double").alias("score")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"),
        F.sum((F.col(label) != 1).cast("long")).alias("neg"),
    )


def _cumulative(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    # Range-partition the distinct scores, sum within each range, then add the totals of the ranges
    # before it. The range layout is written once (checkpoint) so both uses see the same ranges.
    checkpoint_dir(counts.sparkSession)
    ranged = counts.repartitionByRange(*groups, F.desc("score")).withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    order = [*[F.col(g) for g in groups], F.desc("score")]
    local = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy(*groups, "_range").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_range",
        F.coalesce(F.sum("_rp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_rn").over(before), F.lit(0)).alias("_on"),
    )
    cum = ranged.select(
        *groups, "_range", "score", "pos", "neg",
        F.sum("pos").over(local).alias("_lp"), F.sum("neg").over(local).alias("_ln"),
    )
    joined = cum.join(F.broadcast(offsets), [*groups, "_range"])
    return joined.select(
        *groups, "score", "pos", "neg", (F.col("_op") + F.col("_lp")).alias("tp"), (F.col("_on") + F.col("_ln")).alias("fp")
    )


def _cumulative_few(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    # For scores known to take a handful of values (hard 0/1 predictions): a window per group over
    # that handful of rows.
    w = Window.partitionBy(*groups).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(*groups, "score", "pos", "neg", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"))


def binary_areas(
    df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label", few_scores: bool = False
) -> DataFrame:
    """(groups..., n_pos, n_neg, area_under_roc, area_under_pr) per group.

    ROC: starts at (0,0), ends at (1,1), ties grouped; 0.0 without positives, 1.0 without negatives.
    PR: starts at recall 0 with the first point's precision; 0.0 without positives, 1.0 without negatives.
    Pass ``few_scores`` only when the score takes a bounded handful of values, such as hard predictions.
    """
    groups = list(groups)
    counts = score_counts(df, groups, score, label)
    cum = _cumulative_few(counts, groups) if few_scores else _cumulative(counts, groups)
    tp, fp, pos, neg = F.col("tp"), F.col("fp"), F.col("pos"), F.col("neg")
    prev_tp, prev_fp = tp - pos, fp - neg
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(prev_tp / (prev_tp + prev_fp))
    terms = cum.select(
        *groups,
        "pos",
        "neg",
        (neg * (tp - pos / 2.0)).alias("_roc"),
        (pos * (precision + prev_precision) / 2.0).alias("_pr"),
    )
    sums = terms.groupBy(*groups).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum("_roc").alias("_roc"), F.sum("_pr").alias("_pr")
    )
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")
    roc = F.when(n_pos == 0, F.lit(0.0)).when(n_neg == 0, F.lit(1.0)).otherwise(F.col("_roc") / (n_pos * n_neg))
    pr = F.when(n_pos == 0, F.lit(0.0)).when(n_neg == 0, F.lit(1.0)).otherwise(F.col("_pr") / n_pos)
    return sums.select(*groups, "n_pos", "n_neg", roc.cast("double").alias("area_under_roc"), pr.cast("double").alias("area_under_pr"))


def confusion_counts(predictions: DataFrame, groups: Sequence[str], prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(groups..., tp, fp, fn, tn) of hard 0/1 predictions."""
    p, y = F.col(prediction) == 1, F.col(label) == 1
    return predictions.groupBy(*groups).agg(
        F.sum((p & y).cast("long")).alias("tp"),
        F.sum((p & ~y).cast("long")).alias("fp"),
        F.sum((~p & y).cast("long")).alias("fn"),
        F.sum((~p & ~y).cast("long")).alias("tn"),
    )
