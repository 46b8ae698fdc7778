"""Queries over tag files: lines, counts, the vocabulary and encoded tag lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.functions.paths import PHOTO_PREFIX_LEN, TAGS_PREFIX_LEN
from tagsight.operators import tags as tag_ops
from tagsight.plans.catalog import Catalog
from tagsight.sources import files


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag line of every latest tag file: (item_id, pos, tag)."""
    cat = Catalog(spark, data_dir)
    return tag_ops.explode_tags(cat.tag_file_versions).select("item_id", "pos", "tag")


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct tag over all latest tag files."""
    return Catalog(spark, data_dir).tag_counts


def tag_vocabulary(spark: SparkSession, data_dir: str, size: int = tag_ops.VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most used tags numbered by rank from 0."""
    return Catalog(spark, data_dir, vocabulary_size=size).vocabulary


def tag_rank_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank/frequency series of the vocabulary with each tag's share of all occurrences."""
    cat = Catalog(spark, data_dir)
    return tag_ops.tag_rank_frequency(cat.vocabulary, cat.tag_counts)


def encode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary ids of each tag file's tags in line order: (item_id, tag_ids)."""
    return Catalog(spark, data_dir).encoded.select("item_id", "tag_ids")


def tags_per_photo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of tag lines and known tags per tag file."""
    cat = Catalog(spark, data_dir)
    return tag_ops.tags_per_file_stats(cat.tags, cat.vocabulary)


def scan_images(spark: SparkSession, data_dir: str, pattern: str = "im*.jpg") -> DataFrame:
    """Latest version of every photo file matching ``pattern``, with its bytes."""
    return files.scan_images(Catalog(spark, data_dir).photo_files, pattern)


def scan_tag_files(spark: SparkSession, data_dir: str, pattern: str = "tags*.txt") -> DataFrame:
    """Latest version of every tag file matching ``pattern``, with its text."""
    return files.scan_tag_files(Catalog(spark, data_dir).tag_files, pattern)


def item_id_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, path, item_id) for every distinct photo and tag file path."""
    cat = Catalog(spark, data_dir)
    photos = cat.photo_files.select(F.lit("photo").alias("kind"), "path").distinct()
    tag_paths = cat.tag_files.select(F.lit("tags").alias("kind"), "path").distinct()
    both = photos.unionByName(tag_paths)
    prefix = F.when(F.col("kind") == "photo", F.lit(PHOTO_PREFIX_LEN)).otherwise(F.lit(TAGS_PREFIX_LEN))
    stem = F.substring_index(F.substring_index("path", "/", -1), ".", 1)
    item_id = F.expr("substr(_stem, _prefix + 1)")
    return both.withColumn("_stem", stem).withColumn("_prefix", prefix).select(
        "kind", "path", item_id.alias("item_id")
    )

