"""Reports, cross-validation and scoring of forests on photos whose tags decide their category."""

from datetime import datetime
from hashlib import md5

import pytest

from tagsight.operators import features
from tagsight.plans import jobs, training

LISTING = "path string, modification_time timestamp, length bigint, content binary"
SCORES = "item_id string, model string, scored_at timestamp, probabilities array<float>"
LINES = "line_no bigint, line string"
ITEMS = 80


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up photos: those with an even id have 300 tags of the sea and category 330, the others 300 of the sky and 364."""
    when, photos, tags, scores = datetime(2026, 1, 1), [], [], []
    for i in range(ITEMS):
        photos.append((f"/p/im{i}.jpg", when, 3, b"\xff\xd8\xff"))
        words = "\n".join(f"{'sky' if i % 2 else 'sea'}{n}" for n in range(300)).encode()
        tags.append((f"/t/tags{i}.txt", when, len(words), words))
        low = {1: 0.01, 2: 0.02, 3: 0.03, 4: 0.04, 364 if i % 2 else 330: 0.9}
        scores.append((str(i), "m", when, [low.get(c, 0.0) for c in range(1008)]))
    entry = ["entry {", "  target_class: 330", '  target_class_string: "n1"', "}"]
    return {
        "photo_files": spark.createDataFrame(photos, LISTING),
        "tag_files": spark.createDataFrame(tags, LISTING),
        "class_scores": spark.createDataFrame(scores, SCORES),
        "synset_lines": spark.createDataFrame([(1, "n1\tsea")], LINES),
        "class_map_lines": spark.createDataFrame(list(enumerate(entry, 1)), LINES),
    }


def _draws():
    """(category_id, u) of every observation, by the rule of the split."""
    pairs = [(i, c) for i in range(ITEMS) for c in (1, 2, 3, 4, 364 if i % 2 else 330)]
    return [(c, int(md5(f"42:{i}:{c}".encode()).hexdigest()[:8], 16) / 2**32) for i, c in pairs]


@pytest.mark.parametrize("job", [training.category_model_report, jobs.category_model_training])
def test_reports_on_separable_photos(spark, tables, job):
    test = [c for c, u in _draws() if u >= 0.7]
    got = {r.category_id: tuple(r)[1:] for r in job(spark, tables).collect()}
    assert got == {330: ("sea", len(test), test.count(330), 1.0, 1.0), 364: ("", len(test), test.count(364), 1.0, 1.0)}


def test_each_fold_is_scored_by_the_others(spark, tables):
    got = {(r.target, r.fold): (r.n_rows, r.n_pos, r.area_under_roc) for r in training.cross_validated_forest(spark, tables).collect()}
    for fold in range(3):
        inside = [c for c, u in _draws() if int(u * 3) == fold]
        for target in (330, 364):
            assert got[target, fold] == (len(inside), inside.count(target), pytest.approx(1.0))


def test_tags_alone_give_the_category(spark, tables):
    got = training.forest_tag_scoring(spark, tables).collect()
    assert len(got) == 2 * ITEMS
    assert all(r.prediction == (r.target == (364 if int(r.item_id) % 2 else 330)) for r in got)


def test_vectors_on_pages_are_those_of_whole_categories(spark, tables):
    observations = features.sparse_observations(training.Catalog(spark, tables).scored)
    pages = features.category_vector_pages(observations, 10).collect()
    assert sum(r.category_id == 1 for r in pages) == 8 and max(r.n for r in pages) < 25
    whole = {r.category_id: r for r in features.category_vectors(observations, 10).collect()}
    assert {c: r.n for c, r in whole.items()} == {1: 80, 2: 80, 3: 80, 4: 80, 330: 40, 364: 40}
    assert all([v.item_id for v in r.vectors] == sorted(v.item_id for v in r.vectors) for r in whole.values())
    assert whole == {r.category_id: r for r in features.category_vectors(observations).collect()}
