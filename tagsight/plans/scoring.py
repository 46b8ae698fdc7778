"""Queries over photos, their encoded tags and the classifier's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.functions.arrays import valid_probabilities
from tagsight.functions.paths import PHOTO_PATTERN, PHOTO_PREFIX_LEN
from tagsight.operators import scores as score_ops
from tagsight.operators.reports import is_jpeg
from tagsight.plans.catalog import Catalog
from tagsight.sources.files import latest_versions, with_content


def join_images_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each photo paired with the encoded tags of the same item."""
    return Catalog(spark, data_dir).joined


def filter_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined photos with at least one known tag."""
    return Catalog(spark, data_dir).tagged


def top_k_predictions(spark: SparkSession, data_dir: str, k: int = score_ops.TOP_K) -> DataFrame:
    """Each item's k most probable categories from its current score."""
    return Catalog(spark, data_dir, k=k).top


def explode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item and kept category of the top five."""
    return score_ops.explode_predictions(Catalog(spark, data_dir).top)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid classifier output per item with its best category and number of runs."""
    return score_ops.latest_scores(Catalog(spark, data_dir).class_scores)


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each distinct classifier output row is unusable, if it is."""
    return score_ops.score_validation(Catalog(spark, data_dir).class_scores)


def model_version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the two classifier versions on items scored by both."""
    return score_ops.model_version_agreement(Catalog(spark, data_dir).class_scores)


def name_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's top five categories with their names ('' when unmapped)."""
    cat = Catalog(spark, data_dir)
    exploded = score_ops.explode_predictions(cat.top)
    names = cat.class_names.select("category_id", "name")
    return exploded.join(names, "category_id", "left").select(
        "item_id", "rank", "category_id", "score", F.coalesce("name", F.lit("")).alias("name")
    )


def synset_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The synset-to-name label file as a table."""
    return Catalog(spark, data_dir).synset_names


def class_synsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category-to-synset label file as a table."""
    return Catalog(spark, data_dir).class_synsets


def class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mapped category id with its synset name; fails naming synsets without a name."""
    return Catalog(spark, data_dir).class_names.select("category_id", "name")


def batch_inference(spark: SparkSession, data_dir: str, loader) -> DataFrame:
    """Score every tagged photo's bytes with the model ``loader`` returns: (item_id, path, probabilities).

    Untagged photos are dropped before scoring. The model runs where the photos are read, and only its results leave there.
    """
    from tagsight.operators.inference import batch_inference as infer

    cat = Catalog(spark, data_dir)
    wanted = cat.tagged.select("item_id", "path").join(cat.photo_addresses, ["item_id", "path"])
    return infer(with_content(wanted, cat.photo_files), loader, keep=("item_id", "path"))


def scoring_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, item_id, reason, copy_from, needs_run) for tagged photos whose current bytes have no valid score.

    ``copy_from`` is an item with the same bytes and an up-to-date score. Without one, the first path of each distinct
    content needs a run. Bytes are hashed in the scan, and only digests are compared.
    """
    cat = Catalog(spark, data_dir)
    digests = cat.photo_files.withColumn("digest", F.sha2("content", 256)).withColumn("readable", is_jpeg("content"))
    photos = latest_versions(digests, PHOTO_PATTERN, ("digest", "readable"), PHOTO_PREFIX_LEN).where("readable")
    valid_at = F.when(valid_probabilities("probabilities"), F.col("scored_at"))
    runs = cat.class_scores.groupBy("item_id").agg(F.max(valid_at).alias("valid_at"), F.lit(True).alias("known"))
    state = photos.join(runs, "item_id", "left")
    current = F.coalesce(F.col("valid_at") >= F.col("modification_time"), F.lit(False))
    tagged = cat.encoded.where(F.size("tag_ids") > 0).select("item_id")
    listed = state.where(~current).join(tagged, "item_id", "left_semi")
    sources = state.where(current).groupBy("digest").agg(F.min("item_id").alias("copy_from"))
    firsts = listed.groupBy("digest").agg(F.min("path").alias("first_path"))
    reason = F.when(F.col("known").isNull(), "never_scored").when(F.col("valid_at").isNull(), "invalid").otherwise("outdated")
    needs_run = F.col("copy_from").isNull() & (F.col("path") == F.col("first_path"))
    both = listed.join(firsts.join(sources, "digest", "left"), "digest")
    return both.select("path", "item_id", reason.alias("reason"), "copy_from", needs_run.alias("needs_run"))
