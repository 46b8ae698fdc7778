"""The review list finds wrong categories that are planted in made-up photos."""

import numpy as np
import pytest
from made_photos import photo_tables
from pyspark.sql import functions as F

from tagsight.operators.tag_evidence import STRAY, TagEvidence
from tagsight.plans.review import doubtful_scores
from tagsight.plans.tables import write_numbered


@pytest.mark.parametrize("labels,size", [(5, 50), (40, 60)])
def test_planted_errors_come_first(spark, labels, size):
    rng = np.random.default_rng(labels)
    items, wrong = [], set()
    for i in range(labels * size):
        label = i % labels
        noise = [f"usual{n}" for n in rng.zipf(1.3, 6) if n < 3000] + ["featured"] * int(rng.random() < 0.3)
        seen = label
        if rng.random() < 0.02:
            seen = (label + int(rng.integers(1, labels))) % labels
            wrong.add(str(i))
        items.append((str(i), [f"mark{label}", *noise], {seen * 7: 0.9}))
    tables = photo_tables(spark, items)
    got = doubtful_scores(spark, tables).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(items) + 1))
    assert [(r.probability, r.item_id) for r in got] == sorted((r.probability, r.item_id) for r in got)
    first = got[: len(wrong)]
    assert len(wrong) > 2 and sum(r.item_id in wrong for r in first) >= 0.95 * len(wrong)
    assert all(r.suggested == int(r.item_id) % labels * 7 for r in first if r.item_id in wrong)
    assert sorted(doubtful_scores(spark, tables).collect()) == sorted(got)


def test_an_item_is_judged_without_itself():
    tags = [[0, 1], [0], [0, 2], [1], [1, 2], [1, 2]]
    labels = np.array([3, 3, 3, 8, 8, 8])
    held = np.array([[t in own for t in range(3)] for own in tags], float)
    counts = lambda rows: (np.array([(labels[rows] == c).sum() for c in (3, 8)]), np.array([held[rows][labels[rows] == c].sum(0) for c in (3, 8)]))
    found, _ = TagEvidence(np.array([3, 8]), *counts(np.arange(6))).judge(labels, [np.array(t) for t in tags])
    for i in range(6):
        n, with_tag = counts(np.delete(np.arange(6), i))
        likely = n * np.prod(with_tag[:, tags[i]] / n[:, None] + STRAY / 2, axis=1)
        assert abs(found[i] - likely[int(labels[i] == 8)] / likely.sum()) < 1e-9


def test_small_labels_are_left_out(spark):
    items = [(str(i), ["a"], {1: 0.9}) for i in range(3)] + [("x", ["a"], {2: 0.4}), ("y", [], {2: 0.9})]
    assert doubtful_scores(spark, photo_tables(spark, items)).count() == 0


def test_numbers_without_gaps(spark, tmp_dir):
    rows = spark.range(1000).select(F.pmod(F.xxhash64("id"), F.lit(7)).alias("a"), "id")
    got = write_numbered(rows, ["a", "id"], f"{tmp_dir}/numbered").collect()
    assert [(r.a, r.id) for r in sorted(got, key=lambda r: r["rank"])] == sorted((r.a, r.id) for r in got)
    assert sorted(r["rank"] for r in got) == list(range(1, 1001))
