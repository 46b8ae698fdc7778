"""Text search over photos. All texts are made up for the tests."""

from pyspark.sql import functions as F

from tagsight.plans.search import PhotoIndex, words_of


def test_words_are_composed_and_in_lower_case(spark):
    texts = ["ÉtÉ 2026, snow_man", "日本 МИР", "", None, "--"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r[0] for r in rows.orderBy("id").select(words_of(F.col("text"))).collect()]
    assert got == [["été", "2026", "snow", "man"], ["日本", "мир"], [], None, []]
    broken = spark.sql("SELECT cast(X'61FF62' AS string) AS text").select(words_of(F.col("text"))).first()[0]
    assert broken == ["a", "b"]


def test_further_queries_from_the_written_index(spark, tmp_dir):
    photos = [("1", ["red", "boat"]), ("2", ["red", "red", "sea"]), ("3", ["blue", "sea"]), ("4", []), ("5", ["blue", "sea"])]
    PhotoIndex(spark, f"{tmp_dir}/index").write(spark.createDataFrame(photos, "item_id string, words array<string>"), 3)
    ask = lambda *q: PhotoIndex(spark, f"{tmp_dir}/index").search(spark.createDataFrame([(x,) for x in q], "query string"), 2)
    got = ask("Red", "red", "SEA blue", "none", "", None, "red").collect()
    found = {(r["query"], r["rank"]): r.item_id for r in got}
    assert found == {("Red", 1): "2", ("Red", 2): "1", ("red", 1): "2", ("red", 2): "1", ("SEA blue", 1): "3", ("SEA blue", 2): "5"}
    assert {r.score for r in got if r["rank"] == 1 and r["query"] in ("Red", "red")} == {next(r.score for r in got if r["query"] == "Red" and r["rank"] == 1)}


def test_only_the_best_of_each_bucket_are_shuffled(spark, tmp_dir):
    photos = spark.range(500).select(F.col("id").cast("string").alias("item_id"), F.array(F.lit("common")).alias("words"))
    index = PhotoIndex(spark, f"{tmp_dir}/index")
    index.write(photos, 4)
    found = index.search(spark.createDataFrame([("common",)], "query string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "WindowGroupLimit" in plan.split("Exchange hashpartitioning")[1]
    assert [r.item_id for r in found.orderBy("rank").collect()] == sorted(map(str, range(500)))[:10]
