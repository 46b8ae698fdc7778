"""Jobs over time, spelling merges, tag rules and the tag model against hand-worked or brute-force results.

All photos, tags and scores are made up for the tests.
"""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagsight.operators.rules import tag_set_rules
from tagsight.operators.spelling import merged_spellings
from tagsight.plans import history, jobs, model_scoring, scoring, training
from tagsight.plans.catalog import Catalog
from tagsight.plans.upkeep import KeptCounts

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LISTING = "path string, modification_time timestamp, length bigint, content binary"
JPEG = b"\xff\xd8\xff"


def day(n):
    return START + dt.timedelta(days=n)


def tables(spark, photos=(), tags=(), scores=()):
    """``photos`` (item, day, bytes), ``tags`` (item, day, lines) and ``scores`` (item, day, {category: score})."""
    listed = lambda path, t, content: (path, day(t), len(content), bytearray(content))
    photo_rows = [listed(f"/p/im{i}.jpg", t, c) for i, t, c in photos]
    tag_rows = [listed(f"/t/tags{i}.txt", t, "\n".join(lines).encode()) for i, t, lines in tags]
    score_rows = [(i, "m", day(t), [float(p.get(c, 0)) for c in range(1008)] if p is not None else None) for i, t, p in scores]
    return {
        "photo_files": spark.createDataFrame(photo_rows, LISTING),
        "tag_files": spark.createDataFrame(tag_rows, LISTING),
        "class_scores": spark.createDataFrame(score_rows, "item_id string, model string, scored_at timestamp, probabilities array<float>"),
    }


def test_refresh_counts_edits_and_later_scores(spark, tmp_dir):
    photos = [(i, 0, JPEG) for i in "abc"]
    first = tables(spark, photos, [("a", 0, ["sky", "sky"]), ("b", 0, ["sea"])], [("a", 0, {7: 0.9}), ("b", 0, {7: 0.8})])
    later = tables(spark, [], [("a", 40, ["sky", "dog"]), ("c", 40, ["sea"])], [("b", 40, {8: 0.9}), ("c", 41, {7: 0.9})])
    counts = KeptCounts(spark, f"{tmp_dir}/one")
    got = counts.apply(first)
    assert sorted(map(tuple, got.collect())) == [(7, "sea", 0, 1), (7, "sky", 0, 2)]
    expected = [(7, "dog", 0, 1), (7, "sky", 2, 1), (8, "sea", 0, 1)]
    assert sorted(map(tuple, counts.apply(later).collect())) == expected
    assert counts.apply(first).count() == 0
    both = {name: first[name].unionByName(later[name]) for name in first}
    assert sorted(map(tuple, history.association_refresh(spark, both, f"{tmp_dir}/two").collect())) == expected


def test_backtest_counts_hits_of_later_items(spark):
    photos = [(i, 0, JPEG) for i in "abc"] + [(i, 40, JPEG) for i in "de"]
    tags = [("a", 0, ["sky", "sky"]), ("b", 0, ["sky", "sea"]), ("c", 0, ["dog"]), ("d", 40, ["sky", "new"]), ("e", 40, ["dog"])]
    scores = [("a", 0, {7: 0.9}), ("b", 0, {7: 0.9}), ("c", 0, {8: 0.4}), ("d", 40, {7: 0.9}), ("e", 40, {9: 0.9})]
    got = history.association_backtest(spark, tables(spark, photos, tags, scores), k=1)
    assert sorted(map(tuple, got.collect())) == [(7, 2, 1, 1.0, 1.0), (9, 0, 1, 0.0, 0.0)]


def test_worklist_runs_each_content_once(spark):
    photos = [("a", 0, JPEG + b"1"), ("b", 5, JPEG + b"1"), ("c", 5, JPEG + b"2"), ("d", 5, JPEG + b"2"), ("e", 5, b"html"), ("f", 5, JPEG + b"3")]
    tags = [(i, 0, ["x"]) for i in "bcdef"]
    scores = [("a", 1, {1: 1.0}), ("b", 1, {1: 1.0}), ("c", 6, None), ("f", 6, {1: 1.0})]
    got = sorted(tuple(r)[1:] for r in scoring.scoring_worklist(spark, tables(spark, photos, tags, scores)).collect())
    assert got == [("b", "outdated", "a", False), ("c", "invalid", None, True), ("d", "never_scored", None, False)]


def test_spellings_merge(spark, tmp_dir):
    lines = [("Sky", 2), ("sky ", 2), ("SKY", 1), ("café", 1), ("café", 3), ("﻿", 9), ("a b", 1), ("a  b", 1)]
    got = {r.tag: (r.canonical, r.n_merged) for r in merged_spellings(spark.createDataFrame(lines, "tag string, n long")).collect()}
    assert got == {
        "Sky": ("Sky", 5), "sky ": ("Sky", 5), "SKY": ("Sky", 5), "café": ("café", 4), "café": ("café", 4),
        "a b": ("a b", 1), "a  b": ("a  b", 1),
    }
    files = tables(spark, tags=[("1", 0, ["sky", "SKY", "dog"]), ("2", 0, [])])
    coded = {r.tag: r.tag_id for r in jobs.tag_spelling_merge(spark, files, tmp_dir).collect()}
    assert coded == {"sky": 0, "SKY": 0, "dog": 1}
    encoded = {r.item_id: r.tag_ids for r in spark.read.parquet(f"{tmp_dir}/encoded_tags").collect()}
    assert encoded == {"1": [0, 0, 1], "2": []}


def test_rules_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(sorted({int(t) for t in rng.integers(0, 7, 5)}), sorted({int(c) for c in rng.integers(0, 3, 1)})) for _ in range(60)]
    n_set, n_both = Counter(), Counter()
    for tags, categories in rows:
        for size in range(2, len(tags) + 1):
            for chosen in combinations(tags, size):
                n_set[chosen] += 1
                n_both.update((chosen, c) for c in categories)
    expected = {k: (n, n_set[k[0]]) for k, n in n_both.items() if n > 3 and 10 * n >= 60 and 2 * n > n_set[k[0]]}
    baskets = spark.createDataFrame(rows, "tag_ids array<int>, category_ids array<int>")
    got = {(tuple(r.tag_ids), r.category_id): (r.n_both, r.n_set) for r in tag_set_rules(baskets, min_share=0.1).collect()}
    assert got == expected and expected
    assert tag_set_rules(baskets.limit(0)).count() == 0


def test_tag_model_names_categories(spark, tmp_dir):
    items = [(str(i), i % 3) for i in range(120)]
    data = tables(
        spark, [(i, 0, JPEG) for i, _ in items], [(i, 0, [f"own{c}", "common", f"n{int(i) % 7}"]) for i, c in items],
        [(i, 0, {c + 10: 0.9}) for i, c in items],
    )
    got = training.tags_to_category_model(spark, data, tmp_dir).collect()
    assert len(got) > 20 and all(r.predicted == r.category_id and 0 < r.probability <= 1 for r in got)
    assert {r.baseline for r in got} <= {10, 11, 12} and len({r.baseline for r in got}) == 1
    empty = {name: table.limit(0) for name, table in data.items()}
    assert training.tags_to_category_model(spark, empty, f"{tmp_dir}/empty").count() == 0


def test_supplied_model_drives_the_associations(spark, sf01, tmp_dir):
    got = {(r.category_id, r.tag_id): (r.n_pairs, r.mean_score) for r in model_scoring.model_scored_associations(spark, sf01, tmp_dir).collect()}
    cat = Catalog(spark, sf01)
    newest = max(cat.tables.table("model_files").collect(), key=lambda r: (r.modification_time, r.path))
    weights = np.frombuffer(newest.content, "<f4").reshape(1008, 257).astype(float)
    latest = {}
    for r in cat.photo_files.select("path", "modification_time", "content").collect():
        latest[r.path] = max(latest.get(r.path, (r.modification_time, b"")), (r.modification_time, bytes(r.content)))
    scores = defaultdict(list)
    for r in cat.tagged.collect():
        content = latest[r.path][1]
        if content[:3] != JPEG:
            continue
        logits = weights[:, 0] + weights[:, 1:] @ (np.bincount(np.frombuffer(content, np.uint8), minlength=256) / len(content))
        p = np.exp(logits - logits.max())
        p /= p.sum()
        for c in np.flatnonzero(p > 0.5):
            for t in r.tag_ids:
                scores[int(c), t].append(p[c])
    totals = Counter()
    for (c, _), found in scores.items():
        totals[c] += len(found)
    expected = {k: (len(v), np.mean(v)) for k, v in scores.items() if totals[k[0]] > 1}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and got[k][1] == pytest.approx(mean) for k, (n, mean) in expected.items())
    assert spark.read.parquet(f"{tmp_dir}/report").select(F.count("*")).first()[0] <= 2
