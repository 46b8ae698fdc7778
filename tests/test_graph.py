"""Co-occurrence graph jobs against brute-force versions on small made-up graphs."""

import numpy as np

from tagsight.operators import graph


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, w) for a, b, w in pairs], "tag_a int, tag_b int, n_items bigint")


def test_cooccurrence_counts_distinct_tags_per_item(spark):
    enc = spark.createDataFrame(
        [("a", [1, 2, 3, 1]), ("b", [1, 2]), ("c", [2, 3]), ("d", []), ("e", [3, 3])], "item_id string, tag_ids array<int>"
    )
    got = {(r.tag_a, r.tag_b): r.n_items for r in graph.tag_cooccurrence(enc).collect()}
    assert got == {(1, 2): 2, (2, 3): 2}
    all_pairs = {(r.tag_a, r.tag_b): r.n_items for r in graph.tag_cooccurrence(enc, min_items=1).collect()}
    assert all_pairs == {(1, 2): 2, (1, 3): 1, (2, 3): 2}


def test_components_match_union_find(spark):
    pairs = [(1, 2, 2), (2, 3, 5), (7, 8, 2), (10, 11, 3), (11, 12, 2), (12, 10, 4), (4, 9, 2)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for n in parent:
        expected[n] = find(n)
    got = {r.tag_id: (r.component, r.size) for r in graph.connected_components(_edges(spark, pairs)).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert got[10] == (10, 3) and got[4] == (4, 2)


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1, 2) for i in range(300)]
    star = [(1000, 1001 + i, 2) for i in range(50)]
    rows = graph.connected_components(_edges(spark, chain[::-1] + star)).collect()
    assert {(r.component, r.size) for r in rows} == {(0, 301), (1000, 51)}
    assert len(rows) == 352


def test_pagerank_matches_power_iteration(spark):
    pairs = [(1, 2, 3), (2, 3, 1), (3, 4, 2), (4, 1, 1), (1, 3, 5), (5, 6, 2)]
    nodes = sorted({x for a, b, _ in pairs for x in (a, b)})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in pairs:
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    m = (w / w.sum(axis=1, keepdims=True)).T
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * m @ r
    r = r / r.sum()
    got = {row.tag_id: row.rank for row in graph.pagerank(_edges(spark, pairs)).collect()}
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) / r[idx[n]] < 1e-6
