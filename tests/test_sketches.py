"""Approximate summaries against exact answers on made-up data."""

import random

from pyspark.sql import functions as F

from tagsight.operators import sketches


def test_similar_tags_against_exact_jaccard(spark):
    rng = random.Random(3)
    sets = {t: set(rng.sample(range(400), 40)) for t in range(20)}
    sets[20] = set(list(sets[0])[:36]) | {1000, 1001}  # close to tag 0
    sets[21] = set(sets[1])  # identical to tag 1
    rows = [(str(i), t) for t, items in sets.items() for i in items]
    item_tags = spark.createDataFrame(rows, "item_id string, tag_id int")
    got = {(r.tag_a, r.tag_b): r.est_jaccard for r in sketches.similar_tags(sketches.minhash_signatures(item_tags)).collect()}
    for a in sets:
        for b in sets:
            if a < b:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                if j >= 0.6:
                    assert (a, b) in got and abs(got[(a, b)] - j) <= 0.1
                if j < 0.3:
                    assert (a, b) not in got


def test_heavy_hitters_within_bounds(spark):
    # made-up tags: a few frequent ones among 120,000 that occur once, more than the sketch can track
    frequent = {"featured": 30_000, "sky": 400, "nearly": 140, "rare": 20}
    rows = spark.createDataFrame([(t, n) for t, n in frequent.items()], "tag string, n int")
    repeated = rows.select("tag", F.explode(F.expr("sequence(1, n)"))).select("tag")
    once = spark.range(120_000).select(F.concat(F.lit("once"), "id").alias("tag"))
    tags = repeated.unionByName(once).repartition(6).unionByName(spark.createDataFrame([(None,)], "tag string"))
    total = 120_000 + sum(frequent.values())
    got = {r.tag: r.est_n for r in sketches.heavy_hitters(tags).collect()}
    assert {t for t, n in frequent.items() if n >= 0.001 * total} <= set(got)
    assert all(0.0009 * total <= frequent.get(t, 1) <= n <= frequent.get(t, 1) + 0.0001 * total for t, n in got.items())
    assert sketches.heavy_hitters(tags.limit(0)).collect() == []


def test_approx_distinct_per_month(spark):
    import datetime as dt

    rows = [(f"tag{i % 700}", dt.datetime(2026, 1 + (i % 3), 5, tzinfo=dt.timezone.utc)) for i in range(6000)]
    tags = spark.createDataFrame(rows, "tag string, modification_time timestamp")
    got = {r.month.month: (r.n_distinct, r.n_occurrences) for r in sketches.approx_distinct_tags_monthly(tags).collect()}
    for m in (1, 2, 3):
        exact = len({f"tag{i % 700}" for i in range(6000) if 1 + (i % 3) == m})
        assert abs(got[m][0] - exact) <= 0.05 * exact and got[m][1] == 2000


def test_quantiles_within_rank_error(spark):
    rows = [(1, i / 1000.0) for i in range(1000)]
    df = spark.createDataFrame(rows, "category_id int, score double")
    r = sketches.approx_score_quantiles(df).first()
    assert r.n == 1000 and abs(r.p50 - 0.5) <= 0.01 and abs(r.p90 - 0.9) <= 0.01
    assert df.where(F.col("category_id") == 2).count() == 0


def test_no_tags_have_no_similar_pairs(spark):
    none = spark.createDataFrame([], "item_id string, tag_id int")
    assert sketches.similar_tags(sketches.minhash_signatures(none)).collect() == []
