"""Kept counts and split logs: equal to counting everything again, and reading only what a delivery touches."""

import datetime as dt
import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagsight.operators.associations import association_weights, confident_pairs
from tagsight.plans.catalog import Catalog
from tagsight.plans.history import rows_timed
from tagsight.plans.jobs import store_items, stored_catalog
from tagsight.plans.tables import BatchLog, _bucket_name
from tagsight.plans.upkeep import KeptCounts
from tagsight.sources.tables import TableSet
from tagsight.streaming import jobs as streams

DAYS = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (2, 4, 6)]


def spoil(folder, parts):
    """Replace the data of all parts but ``parts`` by bytes that no reader accepts."""
    files = [f for f in glob.glob(f"{folder}/**/*.parquet", recursive=True) if int(f.split("_part=")[1].split("/")[0]) not in parts]
    for name in files:
        with open(name, "wb") as out:
            out.write(b"not a table")
    return len(files)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_counts_equal_a_full_recount_in_any_order(spark, sf01, tmp_dir):
    tables = TableSet(spark, sf01)
    slices = [
        rows_timed(tables, lambda t: (t >= DAYS[0]) & (t < DAYS[1])),
        rows_timed(tables, lambda t: t >= DAYS[1]),
        rows_timed(tables, lambda t: t < DAYS[0]),
    ]
    counts = KeptCounts(spark, tmp_dir, n_parts=4, compact_every=1)
    for delivery in slices:
        counts.apply(delivery)
    cat = Catalog(spark, sf01)
    assert rows(counts.tag_counts()) == rows(cat.tag_counts.select("tag", "n"))
    expected = association_weights(confident_pairs(cat.pairs)).join(cat.vocabulary.select("tag_id", "tag"), "tag_id")
    assert rows(counts.associations.current().select("category_id", "tag", "n")) == rows(expected.select("category_id", "tag", "w"))


def delivery(spark, items, day, tag):
    """Photos, tag files and scores of ``items``, made up for the tests."""
    at = dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    listing = "path string, modification_time timestamp, length bigint, content binary"
    return {
        "photo_files": spark.createDataFrame([(f"/p/im{i}.jpg", at, 1, bytearray(b"x")) for i in items], listing),
        "tag_files": spark.createDataFrame([(f"/t/tags{i}.txt", at, 1, bytearray(tag)) for i in items], listing),
        "class_scores": spark.createDataFrame(
            [(str(i), "m", at, [0.9] + [0.0] * 1007) for i in items],
            "item_id string, model string, scored_at timestamp, probabilities array<float>",
        ),
    }


def test_a_delivery_reads_only_the_parts_of_its_items(spark, tmp_dir):
    counts = KeptCounts(spark, tmp_dir, n_parts=8)
    counts.apply(delivery(spark, range(40), 1, b"sky"))
    parts = counts.kept["tags"].parts_of(spark.createDataFrame([("7",)], "item_id string"))
    assert all(spoil(f"{tmp_dir}/{name}", parts) for name in ("photos", "tags", "scores"))
    changed = counts.apply(delivery(spark, [7], 2, b"sea\nsky\nsea"))
    assert rows(changed) == {(0, "sea", 0, 2): 1}
    assert rows(counts.tag_counts()) == {("sky", 40): 1, ("sea", 2): 1}
    with pytest.raises(Exception):
        counts.kept["tags"].read().collect()


def test_a_failed_delivery_leaves_nothing_behind(spark, tmp_dir, monkeypatch):
    counts = KeptCounts(spark, tmp_dir, n_parts=2)
    counts.apply(delivery(spark, [1], 1, b"sky"))
    with monkeypatch.context() as patch:
        patch.setattr(counts.associations, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            counts.apply(delivery(spark, [1, 2, 3], 2, b"lost"))
    assert rows(counts.tag_counts()) == {("sky", 1): 1}
    assert rows(counts.apply(delivery(spark, [4], 3, b"sea"))) == {(0, "sea", 0, 1): 1}
    assert rows(counts.tag_counts()) == {("sky", 1): 1, ("sea", 1): 1}


def test_split_logs_keep_all_rows_and_empty_batches(spark, tmp_dir):
    keep = lambda df: df.groupBy("k").agg(F.max("v").alias("v"), F.max("batch_id").alias("batch_id"))
    log = BatchLog(spark, f"{tmp_dir}/log", "k string, v int", keep, ["k"], 4)
    assert log.read().count() == 0
    log.write(spark.createDataFrame([], "k string, v int"), 0)
    assert log.read().count() == 0
    log.write(spark.createDataFrame([(None, 1), ("a", 1), ("b", 1)], "k string, v int"), 1)
    log.compact(1)
    log.write(spark.createDataFrame([("a", 2)], "k string, v int"), 2)
    assert rows(log.read().select("k", "v")) == {(None, 1): 1, ("a", 1): 1, ("b", 1): 1, ("a", 2): 1}
    own = log.parts_of(spark.createDataFrame([(None,), ("a",)], "k string"))
    assert {(None, 1), ("a", 1), ("a", 2)} <= set(rows(log.read(None, own).select("k", "v")))


def test_a_micro_batch_reads_only_the_parts_of_its_items(spark, tmp_dir):
    def arrive(items, day, tag):
        for name, df in delivery(spark, items, day, tag).items():
            df.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/{name}")

    def run():
        names = ("photo_files", "tag_files", "class_scores")
        opened = [spark.readStream.schema(spark.read.parquet(f"{tmp_dir}/{n}").schema).parquet(f"{tmp_dir}/{n}") for n in names]
        vocabulary = spark.createDataFrame([("sky", 0), ("sea", 1)], "tag string, tag_id int")
        return streams.photo_scoring(spark, streams.item_events(*opened), vocabulary, f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")

    arrive(range(40), 1, b"sky")
    assert run().count() == 40
    state = streams.ItemState(spark, f"{tmp_dir}/out", None)
    parts = state.tags.parts_of(spark.createDataFrame([("7",)], "item_id string"))
    assert all(spoil(f"{tmp_dir}/out/{name}", parts) for name in ("state_photos", "state_tags", "state_scores"))
    arrive([7], 2, b"sea\nsky")
    got = {r.item_id: r.tag_ids for r in run().collect()}
    assert got == {str(i): [1, 0] if i == 7 else [0] for i in range(40)}


def test_stored_items_join_without_moving_rows(spark, sf01, tmp_dir):
    store_items(spark, sf01, tmp_dir, 4)
    for name in ("photos", "encoded", "top"):  # as in a new session, whose catalog doesn't know the tables
        spark.sql(f"DROP TABLE {_bucket_name(f'{tmp_dir}/{name}')}")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = stored_catalog(spark, sf01, tmp_dir, 4).scored
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
        columns = ["item_id", "path", "length", F.col("tag_ids").cast("string"), F.col("top").cast("string")]
        assert rows(scored.select(*columns)) == rows(Catalog(spark, sf01).scored.select(*columns))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
