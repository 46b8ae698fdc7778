"""Versioned upserts are idempotent and order-free; label tables parse and fail loudly."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from tagsight.plans import jobs
from tagsight.plans.tables import BatchLog, VersionedTable, upsert
from tagsight.sources import labels


def test_upsert_is_order_free_and_idempotent(spark, tmp_dir):
    a = spark.createDataFrame([("1", 1, "old"), ("2", 5, "b")], "item_id string, t int, v string")
    b = spark.createDataFrame([("1", 3, "new"), ("3", 1, "c"), ("3", 1, "c")], "item_id string, t int, v string")
    one = VersionedTable(spark, f"{tmp_dir}/one")
    upsert(one, a, ["item_id"], ["t"], 0)
    upsert(one, b, ["item_id"], ["t"], 1)
    upsert(one, b, ["item_id"], ["t"], 1)  # replay of batch 1: skipped
    two = VersionedTable(spark, f"{tmp_dir}/two")
    upsert(two, b, ["item_id"], ["t"], 0)
    upsert(two, a, ["item_id"], ["t"], 1)
    upsert(two, a, ["item_id"], ["t"], 2)  # the same rows again under a new id change nothing
    rows = lambda t: sorted(tuple(r) for r in t.current().collect())
    assert rows(one) == rows(two) == [("1", 3, "new"), ("2", 5, "b"), ("3", 1, "c")]
    assert one.head()[0] == 2


def _lines(spark, texts):
    return spark.createDataFrame([Row(line_no=i + 1, line=t) for i, t in enumerate(texts)])


def test_label_files(spark):
    # made-up label files
    names = _lines(spark, ["# header", "n00000001\tred fox, vulpes", "n00000002\tsea oak", "", "n00000001\tred fox"])
    classes = _lines(
        spark,
        ["# header", "", "entry {", "  target_class: 7", '  target_class_string: "n00000001"', "}",
         "entry {", "  target_class: 8", '  target_class_string: "n00000002"', "}",
         "entry {", "  target_class: 7", '  target_class_string: "n00000002"', "}"],
    )
    sn = {r.synset: r.name for r in labels.synset_names(names).collect()}
    assert sn == {"n00000001": "red fox", "n00000002": "sea oak"}
    cs = {r.category_id: r.synset for r in labels.class_synsets(classes).collect()}
    assert cs == {7: "n00000002", 8: "n00000002"}
    cn = {r.category_id: r.name for r in labels.class_names(labels.class_synsets(classes), labels.synset_names(names)).collect()}
    assert cn == {7: "sea oak", 8: "sea oak"}


def test_missing_synset_name_fails_naming_it(spark):
    names = _lines(spark, ["n00000001\tred fox"])
    classes = _lines(spark, ["  target_class: 1", '  target_class_string: "n00000009"', "  target_class: 2",
                             '  target_class_string: "n00000001"'])
    with pytest.raises(Exception, match="n00000009"):
        labels.class_names(labels.class_synsets(classes), labels.synset_names(names)).count()
    with pytest.raises(Exception, match="n00000009"):
        labels.class_names(labels.class_synsets(classes), labels.synset_names(names)).collect()


def test_deliveries_to_one_table_add_up(spark, tmp_dir):
    listing = "path string, modification_time timestamp, length bigint, content binary"

    def delivery(*files):
        rows = [(f"/tags/tags{i}.txt", dt.datetime(2026, 1, day), 4, bytearray(b"sky\n")) for i, day in files]
        return {"tag_files": spark.createDataFrame(rows, listing)}

    first, second = delivery((1, 1), (2, 1)), delivery((2, 5), (3, 5))
    for batch, tables in enumerate([first, second, first]):
        current = jobs.tag_file_upsert(spark, tables, f"{tmp_dir}/tags", batch_id=batch % 2)
    assert sorted((r.item_id, r.modification_time.day) for r in current.collect()) == [("1", 1), ("2", 5), ("3", 5)]
    assert jobs.tag_file_upsert(spark, delivery((4, 1)), f"{tmp_dir}/tags").count() == 4


def test_only_finished_snapshots_and_missing_folders_are_passed_over(spark, tmp_dir):
    log = BatchLog(spark, f"{tmp_dir}/log", "k int", lambda df: df.dropDuplicates(["k"]))
    assert log.read().count() == 0
    rows = lambda *ks: spark.createDataFrame([(k,) for k in ks], "k int")
    log.write(rows(1, 1), 0)
    log.write(rows(2), 1)
    # a snapshot that a crash left half written
    spark.createDataFrame([(9, 1)], "k int, batch_id bigint").write.parquet(f"{log.snapshots}/upto=1")
    assert sorted(r.k for r in log.read().collect()) == [1, 1, 2]
    log.compact(1)
    assert sorted(r.k for r in log.read().collect()) == [1, 2]
    broken = VersionedTable(spark, f"{tmp_dir}/broken")
    os.makedirs(f"{broken.root}/_commits")
    with open(f"{broken.root}/_commits/part-0.parquet", "wb") as f:
        f.write(b"not parquet")
    with pytest.raises(Exception):
        upsert(broken, rows(1), ["k"], ["k"], 0)
