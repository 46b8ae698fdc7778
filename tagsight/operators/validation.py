"""Checks that sort delivered files into usable rows and quarantined rows with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsight.functions.paths import base_name
from tagsight.functions.text import latin1_lines
from tagsight.operators.reports import is_jpeg

# Longest tag, in bytes, that a clean tag file may hold.
MAX_TAG_BYTES = 255


def photo_ingest_validation(photo_files: DataFrame) -> DataFrame:
    """(path, modification_time, item_id, length, sha256, reason) for every distinct delivery.

    reason is null for a valid photo, else the first failing check of 'bad_name', 'empty',
    'not_jpeg', 'superseded'. The latest-version test is a window per path, which holds a path's
    deliveries only (a handful each).
    """
    # digest and magic bytes are taken in the scan, so the image bytes never travel
    rows = photo_files.select(
        "path", "modification_time", "length", F.sha2("content", 256).alias("sha256"), is_jpeg().alias("_jpeg")
    ).dropDuplicates(["path", "modification_time"])
    name = base_name("path")
    id_part = F.regexp_extract(name, r"^im([^.]*)", 1)
    good_name = name.startswith("im") & name.endswith(".jpg") & id_part.rlike(r"^[0-9]+$")
    item_id = F.when(good_name, id_part)
    latest = F.max("modification_time").over(Window.partitionBy("path"))
    reason = (
        F.when(~good_name, F.lit("bad_name"))
        .when(F.col("length") == 0, F.lit("empty"))
        .when(~F.col("_jpeg"), F.lit("not_jpeg"))
        .when(F.col("modification_time") < latest, F.lit("superseded"))
    )
    return rows.select(
        "path",
        "modification_time",
        item_id.alias("item_id"),
        "length",
        "sha256",
        reason.alias("reason"),
    )


def tag_file_validation(tag_files: DataFrame) -> DataFrame:
    """One row per distinct (path, modification_time) with the checks of a clean tag list."""
    rows = tag_files.dropDuplicates(["path", "modification_time"])
    lines = latin1_lines("content")
    text = F.decode("content", "ISO-8859-1")
    valid_utf8 = F.try_validate_utf8(F.col("content").cast("string")).isNotNull()
    checked = rows.select(
        "path",
        "modification_time",
        F.size(lines).cast("int").alias("n_lines"),
        (~base_name("path").rlike(r"^tags[0-9]+\.txt$")).alias("bad_name"),
        (F.col("length") == 0).alias("empty"),
        (~valid_utf8).alias("bad_utf8"),
        text.startswith("\u00ef\u00bb\u00bf").alias("has_bom"),
        F.exists(lines, lambda x: x == F.lit("")).alias("blank_line"),
        (F.size(F.array_distinct(lines)) < F.size(lines)).alias("repeated_tag"),
        F.exists(lines, lambda x: F.length(x) > MAX_TAG_BYTES).alias("long_tag"),
    )
    flags = ["bad_name", "empty", "bad_utf8", "has_bom", "blank_line", "repeated_tag", "long_tag"]
    ok = ~F.greatest(*[F.col(f) for f in flags])
    return checked.withColumn("ok", ok)

