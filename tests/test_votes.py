"""Votes of an item's tags, added up where the item is. All rows are made up."""

from collections import defaultdict

import numpy as np
import pytest

from tagsight.operators.associations import category_from_tags
from tagsight.operators.graph import propagate_categories
from tagsight.operators.votes import elected


@pytest.fixture(scope="module")
def made_votes(spark):
    rng = np.random.default_rng(5)
    votes = [(t, c, float(rng.integers(0, 4))) for t in range(30) for c in rng.permutation(50)[:12].tolist()]
    voters = [(f"i{i}", int(t), float(rng.integers(1, 3))) for i in range(200) for t in rng.integers(0, 40, 5)] + [("none", 35, 1.0), (None, 3, 1.0)]
    return votes, voters


@pytest.mark.parametrize("k", [1, 4])
def test_elections_match_plain_sums(spark, made_votes, k):
    votes, voters = made_votes
    sums = defaultdict(lambda: defaultdict(float))
    for item, voter, weight in voters:
        for v, choice, strength in votes:
            if v == voter:
                sums[item][choice] += weight * strength
    want = {(i, n, c, s) for i, of in sums.items() for n, (c, s) in enumerate(sorted(of.items(), key=lambda x: (-x[1], x[0]))[:k], 1)}
    tables = spark.createDataFrame(voters, "item_id string, voter int, weight double"), spark.createDataFrame(votes, "voter int, choice int, v double")
    got = [tuple(r) for r in elected(*tables, k).collect()]
    assert set(got) == want and len(got) == len(want)
    assert elected(tables[0], tables[1].limit(0), k).count() == 0


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_guesses_dont_spread_items_over_categories(spark):
    encoded = spark.createDataFrame([("a", [1, 1, 2])], "item_id string, tag_ids array<int>")
    votes = spark.createDataFrame([(1, 7, 0.5), (2, 8, 0.9)], "tag_id int, category_id int, v double")
    guessed = category_from_tags(encoded, votes, spark.createDataFrame([("a", 8)], "item_id string, top1 int"))
    assert [tuple(r) for r in guessed.collect()] == [("a", 7, 1.0, 8)]
    assert "Aggregate [item_id" in _plan(guessed) and "category_id" not in _plan(guessed)


def test_propagation_doesnt_spread_items_over_categories(spark, monkeypatch):
    from tagsight.operators import graph

    rounds = []
    monkeypatch.setattr(graph, "elected", lambda *tables: rounds.append(1) or elected(*tables))
    links = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2)], "item_id string, tag_id int")
    labels = propagate_categories(links, spark.createDataFrame([("a", 5)], "item_id string, category_id int"))
    assert {tuple(r) for r in labels.collect()} == {("a", 5, 0), ("b", 5, 1), ("c", 5, 2)} and len(rounds) == 3
