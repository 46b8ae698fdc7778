"""Tag suggestions, guesses from tags and label propagation against plain-Python versions."""

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagsight.operators import associations as assoc
from tagsight.operators import graph
from tagsight.operators.scores import latest_scores
from tagsight.plans.catalog import Catalog

from fixture_tables import write_fixture


@pytest.fixture(scope="module")
def cat(spark):
    return Catalog(spark, write_fixture(spark, tempfile.mkdtemp(prefix="tagsight-fixture-")), vocabulary_size=3, k=2)


def test_tag_suggestions_brute_force(cat):
    scored = {r.item_id: (r.tag_ids, [(c.category_id, c.score) for c in r.top]) for r in cat.scored.collect()}
    confident = assoc.tag_category_pairs(cat.scored, 0.0)
    pairs = [(r.category_id, r.tag_id) for r in confident.collect()]
    weights = assoc.association_weights(confident)
    w = defaultdict(int)
    for c, t in pairs:
        w[(c, t)] += 1
    got = {(r.item_id, r.rank): (r.tag_id, r.score) for r in assoc.tag_suggestions(cat.scored, weights, 0.0).collect()}
    expected = {}
    for item, (tags, top) in scored.items():
        score = defaultdict(float)
        for c, s in top:
            for (wc, t), n in w.items():
                if wc == c and t not in tags:
                    score[t] += s * n
        ranked = sorted(score.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for i, (t, s) in enumerate(ranked, 1):
            expected[(item, i)] = (t, s)
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0] and got[k][1] == pytest.approx(expected[k][1])


def test_category_from_tags_brute_force(cat):
    lists, votes = assoc.tag_categories(cat.pairs), assoc.tag_votes(cat.pairs)
    by_tag = {r.tag_id: [(p.category_id, p.score) for p in r.pairs] for r in lists.collect()}
    got = {r.item_id: (r.guessed, r.votes, r.actual_top1) for r in assoc.category_from_tags(cat.encoded, votes, latest_scores(cat.class_scores)).collect()}
    actual = {r.item_id: r.top1 for r in latest_scores(cat.class_scores).collect()}
    expected = {}
    for r in cat.encoded.collect():
        votes = defaultdict(float)
        for t in r.tag_ids:
            for c, s in by_tag.get(t, []):
                votes[c] += s
        if votes:
            c, v = sorted(votes.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            expected[r.item_id] = (c, v, actual.get(r.item_id))
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0] and got[k][2] == expected[k][2] and got[k][1] == pytest.approx(expected[k][1])


def test_propagation_reaches_a_fixed_point(spark):
    # made-up items: a and b are labelled; c shares a tag with a, d shares a tag with c only
    links = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), ("c", 2), ("c", 4), ("d", 4), ("e", 9)], "item_id string, tag_id int"
    )
    seeds = spark.createDataFrame([("a", 10), ("b", 20)], "item_id string, category_id int")
    got = {r.item_id: (r.category_id, r.round) for r in graph.propagate_categories(links, seeds).collect()}
    assert got == {"a": (10, 0), "b": (20, 0), "c": (10, 1), "d": (10, 2)}


def test_seeds_keep_their_labels(spark, sf01):
    from tagsight.plans.analytics import category_label_propagation

    out = category_label_propagation(spark, sf01)
    seeds = out.where("seed").select("item_id", "category_id")
    cat = Catalog(spark, sf01)
    first = cat.scored.select("item_id", F.col("top")[0]["category_id"].alias("category_id"), F.col("top")[0]["score"].alias("s"))
    assert sorted(map(tuple, seeds.collect())) == sorted(map(tuple, first.where("s > 0.5").select("item_id", "category_id").collect()))
    assert out.groupBy("item_id").count().where("count > 1").count() == 0
