"""The whole chain on a small hand-worked fixture (vocabulary of 3, top 2)."""

import pytest
from pyspark.sql import functions as F

from tagsight.operators import associations as assoc
from tagsight.operators import features as feat
from tagsight.plans.catalog import Catalog

from fixture_tables import write_fixture


@pytest.fixture(scope="module")
def cat(spark):
    import tempfile

    folder = write_fixture(spark, tempfile.mkdtemp(prefix="tagsight-fixture-"))
    return Catalog(spark, folder, vocabulary_size=3, k=2)


def test_vocabulary(cat):
    assert [tuple(r) for r in cat.vocabulary.orderBy("tag_id").collect()] == [(0, "sky", 3), (1, "dog", 2), (2, "sea", 2)]


def test_encoded(cat):
    got = {r.item_id: r.tag_ids for r in cat.encoded.collect()}
    assert got == {"1": [0, 2], "2": [0, 1], "3": [1, 0], "4": [], "5": [2]}


def test_join_then_filter(cat):
    assert sorted(r.item_id for r in cat.joined.collect()) == ["1", "2", "3", "4"]
    assert sorted(r.item_id for r in cat.tagged.collect()) == ["1", "2", "3"]


def test_top_k(cat):
    top = {r.item_id: [(c.category_id, round(c.score, 6)) for c in r.top] for r in cat.top.collect()}
    assert top["1"] == [(0, 0.7), (1, 0.2)]
    assert top["2"] == [(0, 0.5), (1, 0.4)]
    assert top["3"] == [(1, 0.6), (2, 0.3)]


def test_pairs_and_lists(cat):
    assert cat.pairs.count() == 12
    lists = assoc.category_tags(cat.pairs)
    got = {r.category_id: [(p.tag_id, round(p.score, 6)) for p in r.pairs] for r in lists.collect()}
    assert got == {0: [(0, 0.7), (2, 0.7)], 1: [(0, 0.6), (1, 0.6)]}
    by_tag = {r.tag_id: [(p.category_id, round(p.score, 6)) for p in r.pairs] for r in assoc.tag_categories(cat.pairs).collect()}
    # scores are stored as floats; float 0.2 widened to double is 0.2000000030 and passes the 0.2 cut,
    # while 0.5 is exact in float and does not pass the 0.5 cut
    assert by_tag[0] == [(0, 0.5), (0, 0.7), (1, 0.2), (1, 0.4), (1, 0.6), (2, 0.3)]
    assert by_tag[1] == [(0, 0.5), (1, 0.4), (1, 0.6), (2, 0.3)]
    assert by_tag[2] == [(0, 0.7), (1, 0.2)]


def test_lists_with_cuts_off_cover_every_category(cat):
    lists = assoc.category_tags(cat.pairs, min_score=-1.0, min_pairs=0)
    assert sorted(r.category_id for r in lists.collect()) == [0, 1, 2]


def test_frequent_categories(cat):
    assert [tuple(r) for r in assoc.frequent_categories(cat.scored, 2).collect()] == [(1, 3)]


def test_sparse_observation(cat):
    obs = feat.sparse_observations(cat.scored, width=3)
    row = obs.where((F.col("item_id") == "3") & (F.col("category_id") == 1)).first()
    assert row.size == 3 and row.indices == [0, 1] and [round(v, 6) for v in row["values"]] == [0.6, 0.6]
    dense = feat.dense_observations(obs).where((F.col("item_id") == "3") & (F.col("category_id") == 2)).first()
    assert [round(v, 6) for v in dense.features] == [0.3, 0.3, 0.0]
