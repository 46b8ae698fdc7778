"""Files written to a folder read back through the file and label readers equal their source rows."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from tagsight.operators.inference import batch_inference, score_table
from tagsight.plans import associations, model_scoring, scoring
from tagsight.plans.catalog import Catalog
from tagsight.sources import files, labels
from tagsight.sources.tables import tables_from_files


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_listing_round_trip(spark, tmp_dir):
    # made-up tag files, including an empty one, a byte-order mark and an invalid UTF-8 byte
    contents = {"tags1.txt": b"sky\r\nsea\r\n", "tags2.txt": b"", "tags3.txt": b"\xef\xbb\xbfcaf\xe9\nx", "notes.md": b"skip"}
    for name, data in contents.items():
        _write(tmp_dir, name, data)
    listing = files.read_file_listing(spark, tmp_dir)
    assert set(listing.columns) == {"path", "modification_time", "length", "content"}
    # Spark's binaryFile reader does not list zero-length files, so tags2.txt is absent
    expected = {k: v for k, v in contents.items() if k.startswith("tags") and v}
    got = {r.path.rsplit("/", 1)[-1]: bytes(r.content) for r in files.scan_files(listing, "tags*.txt").collect()}
    assert got == expected
    text = {r.path.rsplit("/", 1)[-1]: r.hex for r in files.scan_tag_files(listing).select("path", F.hex(F.col("text").cast("binary")).alias("hex")).collect()}
    assert text == {k: v.hex().upper() for k, v in expected.items()}


def test_images_keep_bytes(spark, tmp_dir):
    jpeg = bytes([0xFF, 0xD8, 0xFF, 0xE0]) + bytes(range(256))
    _write(tmp_dir, "im7.jpg", jpeg)
    _write(tmp_dir, "im8.JPG", jpeg)
    rows = files.scan_images(files.read_file_listing(spark, tmp_dir)).collect()
    assert [(r.path.rsplit("/", 1)[-1], bytes(r.content)) for r in rows] == [("im7.jpg", jpeg)]


def test_label_text_files(spark, tmp_dir):
    # made-up label files
    path = _write(tmp_dir, "synsets.txt", b"# synset\twords\nn00000001\tred fox, vulpes\nn00000002\tsea oak\n")
    lines = labels.read_label_file(spark, path)
    assert [tuple(r) for r in lines.orderBy("line_no").collect()][:3] == [
        (1, "# synset\twords"), (2, "n00000001\tred fox, vulpes"), (3, "n00000002\tsea oak")]
    names = {r.synset: r.name for r in labels.synset_names(lines).collect()}
    assert names == {"n00000001": "red fox, vulpes", "n00000002": "sea oak"}


def _constant_model(best: int):
    """Loader of a made-up model that finds category ``best`` in every photo."""

    def load():
        return lambda contents: [[0.9 if i == best else 0.0 for i in range(1008)] for _ in contents]

    return load


def test_chain_from_files_with_a_supplied_model(spark, tmp_dir):
    # made-up photos, tags and label files
    for i in (1, 2):
        _write(tmp_dir, f"im{i}.jpg", bytes([0xFF, 0xD8, 0xFF, i]))
        _write(tmp_dir, f"tags{i}.txt", b"sky\nsea\n")
    synsets = _write(tmp_dir, "synsets.txt", b"n00000001\tred fox\n")
    classes = _write(tmp_dir, "classes.pbtxt", b'entry {\n  target_class: 7\n  target_class_string: "n00000001"\n}\n')
    tables = tables_from_files(spark, f"{tmp_dir}/im*.jpg", f"{tmp_dir}/tags*.txt", synsets, classes)
    photos = files.latest_versions(tables["photo_files"], "im*.jpg", prefix_len=2)
    for best in (7, 9):
        scored = score_table(batch_inference(photos, _constant_model(best)), "made-up")
        rows = associations.category_tags(spark, tables | {"class_scores": scored}).collect()
        assert [(r.category_id, r.n_pairs) for r in rows] == [(best, 4)]
    assert [r.name for r in scoring.class_names(spark, tables).collect()] == ["red fox"]


def test_latest_of_several_tag_files_of_an_item_counts(spark):
    rows = [
        ("/t/tags5.txt", dt.datetime(2026, 1, 2), 4, b"a\r\nb"),
        ("/t/tags5.old.txt", dt.datetime(2026, 1, 1), 1, b"a"),
        ("/t/tags6.txt", dt.datetime(2026, 1, 1), 1, b"b"),
    ]
    catalog = Catalog(spark, "unused")
    catalog.tag_files = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    assert sorted((r.item_id, r.tag_ids) for r in catalog.encoded.collect()) == [("5", [0, 1]), ("6", [1])]


def test_model_job_starts_from_paths(spark, tmp_dir):
    # made-up photos, tags, label files and models; the newer model finds category 7 in every photo
    for i in (1, 2):
        _write(tmp_dir, f"im{i}.jpg", bytes([0xFF, 0xD8, 0xFF, i]))
        _write(tmp_dir, f"tags{i}.txt", b"sky\nsea\n")
    _write(tmp_dir, "im3.jpg", b"<html>")
    _write(tmp_dir, "tags3.txt", b"sky\n")
    synsets = _write(tmp_dir, "synsets.txt", b"n00000001\tred fox\n")
    classes = _write(tmp_dir, "classes.pbtxt", b'entry {\n  target_class: 7\n  target_class_string: "n00000001"\n}\n')
    for name, best, day in (("a.bin", 7, 2), ("b.bin", 9, 1)):
        weights = np.zeros((1008, 257), "<f4")
        weights[best, 0] = 20
        path = _write(tmp_dir, name, weights.tobytes())
        os.utime(path, (day * 86_400, day * 86_400))
    tables = tables_from_files(spark, f"{tmp_dir}/im*.jpg", f"{tmp_dir}/tags*.txt", synsets, classes, models=f"{tmp_dir}/*.bin")
    rows = model_scoring.model_scored_associations(spark, tables, f"{tmp_dir}/out").collect()
    assert sorted((r.category_id, r.name, r.tag, r.n_pairs) for r in rows) == [(7, "red fox", "sea", 2), (7, "red fox", "sky", 2)]
    assert [r.item_id for r in spark.read.parquet(f"{tmp_dir}/out/unreadable").collect()] == ["3"]
