"""Line splitting keeps bytes exactly; item ids come from base names."""

from pyspark.sql import functions as F

from tagsight.functions.paths import base_name_matches, glob_to_regex, item_id_from_path
from tagsight.functions.text import split_lines


def test_line_ends_and_blank_lines(spark):
    df = spark.createDataFrame(
        [(bytearray(b"a\r\nb\nc\rd\r\n"),), (bytearray(b"x\n\ny"),), (bytearray(b""),), (bytearray(b"z"),), (bytearray(b"\n"),)],
        "c binary",
    )
    got = [r.l for r in df.select(split_lines("c").alias("l")).collect()]
    assert got == [["a", "b", "c", "d"], ["x", "", "y"], [], ["z"], [""]]


def test_bytes_survive_split(spark):
    # made-up content: a byte-order mark, an invalid UTF-8 byte and a decomposed accent
    raw = b"\xef\xbb\xbfsky\r\ncaf\xe9\r\ncafe\xcc\x81\n"
    df = spark.createDataFrame([(bytearray(raw),)], "c binary")
    pieces = df.select(F.posexplode(split_lines("c")).alias("pos", "tag")).select(
        "pos", F.hex(F.col("tag").cast("binary")).alias("h")
    ).orderBy("pos").collect()
    assert [bytes.fromhex(r.h) for r in pieces] == [b"\xef\xbb\xbfsky", b"caf\xe9", b"cafe\xcc\x81"]


def test_item_id_from_path(spark):
    df = spark.createDataFrame(
        [("hdfs://x/data/im000123.jpg",), ("hdfs://x/data/im123.jpg",), ("im.jpg",), ("i",), ("/a/b/im5.old.jpg",)], "path string"
    )
    got = [r.i for r in df.select(item_id_from_path("path", 2).alias("i")).collect()]
    assert got == ["000123", "123", "", "", "5"]


def test_base_name_pattern_is_case_sensitive(spark):
    assert glob_to_regex("im*.jpg") == r"^im.*\.jpg$"
    df = spark.createDataFrame([("d/im1.jpg",), ("d/im1.JPG",), ("d/_tmp_upload_1.tmp",), ("im/x.jpg",)], "path string")
    got = [r.m for r in df.select(base_name_matches("path", "im*.jpg").alias("m")).collect()]
    assert got == [True, False, False, False]
