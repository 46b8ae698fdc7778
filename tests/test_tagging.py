"""Tags proposed for photos. All photos are made up but for those of the data folder."""

import numpy as np
from made_photos import photo_tables

from tagsight.plans.tagging import photo_auto_tagging, tag_synonyms


def test_categories_that_decide_the_tags(spark, tmp_dir):
    rng = np.random.default_rng(4)
    items = [(f"{i}", [f"t{i % 12}-{n}" for n in range(5)], rng.dirichlet(np.full(1008, 0.1)) * 0.08 + 0.92 * (np.arange(1008) == i % 12 * 3)) for i in range(500)]
    items += [("none", None, items[3][2]), ("unscored", None, None), ("zeros", ["other"], {})]
    tables = photo_tables(spark, items)
    got = photo_auto_tagging(spark, tables, f"{tmp_dir}/tags").collect()
    tested = [r for r in got if r.part == "test" and r.item_id != "zeros"]
    assert len(tested) > 500 and np.mean([r.hit for r in tested]) >= 0.95
    of = lambda item: [(r.tag, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.item_id == item]
    assert {t for t, _ in of("none")} == {f"t3-{n}" for n in range(5)} and not of("unscored")
    assert all(r.hit is None for r in got if r.part == "untagged")
    for item in {r.item_id for r in got}:
        scores = [s for _, s in of(item)]
        assert len(scores) == 5 and scores == sorted(scores, reverse=True) and 0 <= scores[-1] <= scores[0] <= 1
    assert sorted(map(str, photo_auto_tagging(spark, tables).collect())) == sorted(map(str, got))


def test_guesses_beat_the_most_frequent_tags(spark, data_root, tmp_dir):
    photo_auto_tagging(spark, f"{data_root}/sf0.1", f"{tmp_dir}/tags")
    report = spark.read.parquet(f"{tmp_dir}/tags/report").first()
    assert report.mean_hits > report.mean_baseline_hits + 0.1
    assert spark.read.parquet(f"{tmp_dir}/tags/model").count() > 100


def test_no_photos(spark):
    tables = {name: table.limit(0) for name, table in photo_tables(spark, [("1", ["a"], {1: 0.9})]).items()}
    assert photo_auto_tagging(spark, tables).count() == 0 and tag_synonyms(spark, tables).count() == 0


def test_pairs_of_tags_are_made_where_they_are_counted(spark):
    from tagsight.operators.tag_profiles import tag_pair_sums

    items = spark.createDataFrame([("a", [1, 2, 3], [0.5] * 1008), ("b", [2, 3], [0.25] * 1008)], "item_id string, tag_ids array<int>, probabilities array<float>")
    sums = tag_pair_sums(items, [1, 2, 3])
    dealt = sums._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "flatten" not in dealt and int(dealt.splitlines()[0].rsplit(",", 1)[1]) <= 4 * 36
    assert {(r.a, r.b, r.n, sum(r.sums)) for r in sums.where("first = 0").collect()} == {
        (-1, -1, 2, 21.0), (1, 1, 1, 14.0), (1, 2, 1, 14.0), (1, 3, 1, 14.0), (2, 2, 2, 21.0), (2, 3, 2, 21.0), (3, 3, 2, 21.0)
    }
