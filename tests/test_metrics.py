"""Curve areas against hand-worked values and against spark.ml's evaluator."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tagsight.operators.metrics import binary_areas, confusion_counts

# (prediction, label) pairs with TP 6, FP 1, FN 6, TN 8
PAIRS = [(1.0, 1.0)] * 6 + [(1.0, 0.0)] + [(0.0, 1.0)] * 6 + [(0.0, 0.0)] * 8


def _areas(spark, rows):
    df = spark.createDataFrame([(1, p, y) for p, y in rows], "g int, score double, label double")
    return binary_areas(df, ["g"]).first()


def test_hard_predictions(spark):
    r = _areas(spark, PAIRS)
    assert r.area_under_pr == pytest.approx(11 / 14)
    assert r.area_under_roc == pytest.approx(25 / 36)
    assert (r.n_pos, r.n_neg) == (12, 9)
    df = spark.createDataFrame([(1, p, y) for p, y in PAIRS], "g int, score double, label double")
    few = binary_areas(df, ["g"], few_scores=True).first()
    assert (few.area_under_pr, few.area_under_roc) == pytest.approx((11 / 14, 25 / 36))


def test_one_class_and_constant_cases(spark):
    always_zero = _areas(spark, [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 8)
    assert always_zero.area_under_pr == pytest.approx(0.2) and always_zero.area_under_roc == pytest.approx(0.5)
    no_pos = _areas(spark, [(0.0, 0.0)] * 5)
    assert (no_pos.area_under_pr, no_pos.area_under_roc) == (0.0, 0.0)
    no_neg = _areas(spark, [(1.0, 1.0)] * 3 + [(0.0, 1.0)] * 2)
    assert no_neg.area_under_pr == 1.0 and no_neg.area_under_roc == 1.0


def test_matches_evaluator_on_many_groups(spark):
    rng = random.Random(7)
    rows = []
    for g in range(3):
        for _ in range(400):
            y = float(rng.random() < 0.3)
            s = round(rng.random() * 0.6 + 0.4 * y, 3)  # coarse scores give ties
            rows.append((g, s, y))
    df = spark.createDataFrame(rows, "g int, score double, label double").repartition(5)
    got = {r.g: r for r in binary_areas(df, ["g"]).collect()}
    for g in range(3):
        part = df.where(f"g = {g}")
        for metric, col in (("areaUnderROC", "area_under_roc"), ("areaUnderPR", "area_under_pr")):
            ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName=metric, numBins=0)
            assert getattr(got[g], col) == pytest.approx(ev.evaluate(part), abs=1e-9)


def test_confusion_counts(spark):
    df = spark.createDataFrame([(1, p, y) for p, y in PAIRS], "t int, prediction double, label double")
    r = confusion_counts(df, ["t"]).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (6, 1, 6, 8)
