"""Graph, sketch and report queries over the tag, photo and score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.functions.arrays import valid_probabilities
from tagsight.functions.paths import (
    PHOTO_PATTERN,
    PHOTO_PREFIX_LEN,
    TAGS_PATTERN,
    TAGS_PREFIX_LEN,
    base_name_matches,
    item_id_from_path,
)
from tagsight.functions.text import from_latin1, latin1_lines
from tagsight.operators import graph, reports, sketches
from tagsight.operators import scores as score_ops
from tagsight.plans.catalog import Catalog
from tagsight.sources.files import latest_versions


def _lines_with_time(files: DataFrame) -> DataFrame:
    """Tag lines of the given file versions, each with its file's modification_time."""
    rows = files.select("item_id", "path", "modification_time", F.posexplode(latin1_lines("content")).alias("pos", "piece"))
    return rows.select("item_id", "path", "modification_time", "pos", from_latin1("piece").alias("tag"))


def _distinct_tag_deliveries(cat: Catalog) -> DataFrame:
    """Every distinct tags*.txt delivery (not only the latest per path), with its item id."""
    files = cat.tag_files.where(base_name_matches("path", TAGS_PATTERN)).dropDuplicates(["path", "modification_time"])
    return files.withColumn("item_id", item_id_from_path("path", TAGS_PREFIX_LEN))


# graphs -----------------------------------------------------------------------------------------

def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two vocabulary tags are given to the same photo (pairs in at least two items)."""
    return graph.tag_cooccurrence(Catalog(spark, data_dir).encoded)


def tag_cooccurrence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of vocabulary tags linked by co-use on at least two photos."""
    return graph.connected_components(graph.tag_cooccurrence(Catalog(spark, data_dir).encoded))


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of the tag co-occurrence graph."""
    return graph.pagerank(graph.tag_cooccurrence(Catalog(spark, data_dir).encoded))


def category_label_propagation(spark: SparkSession, data_dir: str, min_score: float = 0.5) -> DataFrame:
    """Spread confident top categories of scored photos to tagged photos without a score, through shared tags.

    Seeds are scored items whose best category scores above ``min_score``; every tagged item
    (a tag file with a known tag) can receive a category. Returns (item_id, category_id, round, seed).
    """
    cat = Catalog(spark, data_dir)
    tagged = cat.encoded.where(F.size("tag_ids") > 0)
    item_tags = tagged.select("item_id", F.explode("tag_ids").alias("tag_id"))
    seeds = cat.scored.select("item_id", F.col("top")[0].alias("b")).where(F.col("b.score") > min_score).select(
        "item_id", F.col("b.category_id").alias("category_id")
    )
    labels = graph.propagate_categories(item_tags, seeds)
    return labels.select("item_id", "category_id", "round", (F.col("round") == 0).alias("seed"))


# sketches ---------------------------------------------------------------------------------------

def approx_distinct_tags_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tags and exact occurrences per UTC month over every distinct delivery."""
    return sketches.approx_distinct_tags_monthly(_lines_with_time(_distinct_tag_deliveries(Catalog(spark, data_dir))))


def approx_tag_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Tags making up at least ``share`` of all occurrences."""
    return sketches.heavy_hitters(Catalog(spark, data_dir).tags, share)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each category's top-five scores."""
    return sketches.approx_score_quantiles(score_ops.explode_predictions(Catalog(spark, data_dir).top))


def approx_similar_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vocabulary tags used on largely the same photos, by MinHash-estimated Jaccard."""
    cat = Catalog(spark, data_dir)
    item_tags = cat.encoded.select("item_id", F.explode(F.array_distinct("tag_ids")).alias("tag_id"))
    return sketches.similar_tags(sketches.minhash_signatures(item_tags))


# reports ----------------------------------------------------------------------------------------

def new_tags_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags first seen in each UTC month and the running number of distinct tags."""
    return reports.new_tags_by_month(_lines_with_time(_distinct_tag_deliveries(Catalog(spark, data_dir))))


def monthly_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's 100 most used tags and their rank in the month before."""
    cat = Catalog(spark, data_dir)
    return reports.monthly_vocabulary_drift(_lines_with_time(cat.tag_file_versions))


def photo_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily photo deliveries, bytes, empty files and non-JPEG files."""
    return reports.photo_volume_daily(Catalog(spark, data_dir).photo_files)


def photos_per_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of scored photos by their top category."""
    cat = Catalog(spark, data_dir)
    with_time = cat.scored.join(cat.photos.select("path", "modification_time"), "path")
    return reports.photos_per_category_daily(with_time)


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids present in some but not all of photos, tag files and valid scores."""
    cat = Catalog(spark, data_dir)
    photos = cat.photo_files.where(base_name_matches("path", PHOTO_PATTERN)).select(
        item_id_from_path("path", PHOTO_PREFIX_LEN).alias("item_id")
    )
    tag_ids = cat.tag_files.where(base_name_matches("path", TAGS_PATTERN)).select(
        item_id_from_path("path", TAGS_PREFIX_LEN).alias("item_id")
    )
    scored = cat.class_scores.where(valid_probabilities("probabilities")).select("item_id")
    return reports.orphan_report(photos, tag_ids, scored)


def duplicate_photo_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of photo paths whose latest content is byte-identical."""
    cat = Catalog(spark, data_dir)
    digests = cat.photo_files.select("path", "modification_time", "length", F.sha2("content", 256).alias("sha256"))
    photos = latest_versions(digests, PHOTO_PATTERN, columns=("length", "sha256"))
    return reports.duplicate_photo_content(photos)


def category_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-five scores of each category in ten equal bins."""
    return reports.category_score_histogram(score_ops.explode_predictions(Catalog(spark, data_dir).top))


def stratified_sample_by_category(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the scored photos of every top category."""
    cat = Catalog(spark, data_dir)
    items = cat.scored.select("item_id", F.col("top")[0]["category_id"].alias("category_id"))
    return reports.stratified_sample(items, fraction)


def tag_zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-law fit of the vocabulary's rank/frequency series."""
    cat = Catalog(spark, data_dir)
    return reports.zipf_fit(cat.vocabulary.select(F.col("tag_id").alias("rank"), "n"))
