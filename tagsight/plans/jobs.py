"""Whole jobs that write tables, each returning what it wrote.

Every job takes ``out_dir``; by default a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.functions.arrays import argmax_struct, valid_probabilities
from tagsight.functions.paths import TAGS_PATTERN, TAGS_PREFIX_LEN, base_name_matches, item_id_from_path
from tagsight.functions.text import split_lines
from tagsight.operators import associations as assoc
from tagsight.operators import features as feat
from tagsight.operators import scores as score_ops
from tagsight.operators import validation
from tagsight.operators.spelling import merged_spellings
from tagsight.operators.tags import encode_tags, tag_vocabulary
from tagsight.plans.catalog import Catalog
from tagsight.plans.tables import VersionedTable, open_buckets, upsert, write_buckets, write_table
from tagsight.plans.training import report_in_steps
from tagsight.session import work_path

# What is stored in buckets of item ids, by the names of the catalog, and the number of buckets. Take so many that a bucket
# fits the memory of a task.
STORED = ("photos", "encoded", "top")
N_BUCKETS = 32


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else work_path(spark, name)


def scored_items_table(cat: Catalog, out_dir: str) -> DataFrame:
    """Write the scored-items table (no image bytes; each item scored once) and return it.

    Category names come from the fixed-size label map, looked up per row (no shuffle).
    """
    names = cat.class_names.agg(F.map_from_entries(F.collect_list(F.struct("category_id", "name")))).scalar()
    lookups = [F.coalesce(F.try_element_at(names, F.col("top")[i]["category_id"]), F.lit("")) for i in range(cat.k)]
    top_names = F.slice(F.array(*lookups), 1, F.size("top"))
    out = cat.scored.select("item_id", "tag_ids", "top", top_names.alias("top_names"))
    return write_table(out, f"{out_dir}/scored_items")


def photo_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join photos to encoded tags, drop untagged ones, attach current scores and write the result."""
    return scored_items_table(Catalog(spark, data_dir), _out(spark, out_dir, "photo_scoring"))


def store_items(spark: SparkSession, data_dir: str, out_dir: str, n_buckets: int = N_BUCKETS) -> None:
    """Write current photos, encoded tag files and scores below ``out_dir``, in buckets of item ids.

    Jobs that run again and again on the same items start from ``stored_catalog`` and join these tables without a shuffle.
    """
    cat = Catalog(spark, data_dir)
    vocabulary = write_table(cat.vocabulary, f"{out_dir}/vocabulary")
    cat = Catalog(spark, data_dir, built={"vocabulary": vocabulary})
    for name in STORED:
        write_buckets(getattr(cat, name), f"{out_dir}/{name}", "item_id", n_buckets)


def stored_catalog(spark: SparkSession, data_dir: str, out_dir: str, n_buckets: int = N_BUCKETS) -> Catalog:
    """The catalog of ``data_dir`` that takes items and vocabulary from what ``store_items`` wrote below ``out_dir``."""
    stored = {name: open_buckets(spark, f"{out_dir}/{name}", "item_id", n_buckets) for name in STORED}
    return Catalog(spark, data_dir, built={**stored, "vocabulary": spark.read.parquet(f"{out_dir}/vocabulary")})


def stored_confident_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The confident tag/category pairs of all scored items, joined from tables stored in buckets of item ids."""
    out = _out(spark, out_dir, "stored_items")
    store_items(spark, data_dir, out)
    return assoc.confident_pairs(stored_catalog(spark, data_dir, out).pairs)


def tag_vocabulary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 1000) -> DataFrame:
    """Count tags over all tag files and write the vocabulary table."""
    cat = Catalog(spark, data_dir, vocabulary_size=size)
    return write_table(cat.vocabulary, f"{_out(spark, out_dir, 'tag_vocabulary')}/vocabulary")


def tag_spelling_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 1000) -> DataFrame:
    """Each distinct tag line with its merged tag's usual spelling, count and vocabulary id.

    Written below ``out_dir``: the merged ``vocabulary``, every file's tags as merged ids (``encoded_tags``), and the tag
    lines that aren't valid UTF-8 (``invalid_lines``).
    """
    out, cat = _out(spark, out_dir, "tag_spelling_merge"), Catalog(spark, data_dir)
    spellings = write_table(merged_spellings(cat.tag_counts), f"{out}/spellings")
    merged = spellings.select(F.col("canonical").alias("tag"), F.col("n_merged").alias("n")).distinct()
    vocabulary = write_table(tag_vocabulary(merged, size), f"{out}/vocabulary")
    ids = F.broadcast(vocabulary.select(F.col("tag").alias("canonical"), "tag_id"))
    coded = spellings.join(ids, "canonical", "left").select("tag", "n", "canonical", "n_merged", "tag_id")
    write_table(encode_tags(cat.tags, coded.where("tag_id IS NOT NULL"), bounded=False), f"{out}/encoded_tags")
    write_table(cat.tags.where(~F.is_valid_utf8("tag")), f"{out}/invalid_lines")
    return coded


def _written_catalog(spark: SparkSession, data_dir: str, out: str) -> tuple[Catalog, DataFrame]:
    vocabulary = write_table(Catalog(spark, data_dir).vocabulary, f"{out}/vocabulary")
    cat = Catalog(spark, data_dir, built={"vocabulary": vocabulary})
    scored = write_table(cat.scored.select("item_id", "tag_ids", "top"), f"{out}/scored_items")
    return cat, scored


def tag_category_associations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Files to lists of the tags seen with each confidently predicted category."""
    out = _out(spark, out_dir, "tag_category_associations")
    _, scored = _written_catalog(spark, data_dir, out)
    pairs = assoc.tag_category_pairs(scored, assoc.CATEGORY_TO_TAGS_MIN_SCORE)
    return assoc.category_tags(pairs).select("category_id", "pairs")


def tag_category_lists_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Files to lists of the categories seen with each vocabulary tag."""
    out = _out(spark, out_dir, "tag_category_lists")
    _, scored = _written_catalog(spark, data_dir, out)
    pairs = assoc.tag_category_pairs(scored, assoc.TAG_TO_CATEGORIES_MIN_SCORE)
    return assoc.tag_categories(pairs).select("tag_id", "pairs")


def label_lookup_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load both label files into one category-name table; fails on mapped synsets without a name."""
    cat = Catalog(spark, data_dir)
    return write_table(cat.class_names, f"{_out(spark, out_dir, 'label_lookup')}/category_names")


def category_model_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, targets: Sequence[int] = feat.DEFAULT_TARGETS
) -> DataFrame:
    """Files to saved per-category forests and their evaluation report.

    Below ``out_dir`` are the observations, the models and the report. A job that was stopped goes on with the same folder.
    """
    out = _out(spark, out_dir, "category_model_training")
    return write_table(report_in_steps(Catalog(spark, data_dir), targets, out), f"{out}/report")


def export_association_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both association directions as line-delimited JSON, one folder per direction."""
    out = _out(spark, out_dir, "association_lists")
    cat = Catalog(spark, data_dir)
    c2t = assoc.category_tags(assoc.tag_category_pairs(cat.scored, assoc.CATEGORY_TO_TAGS_MIN_SCORE))
    t2c = assoc.tag_categories(assoc.tag_category_pairs(cat.scored, assoc.TAG_TO_CATEGORIES_MIN_SCORE))
    names = cat.class_names.select("category_id", "name")
    vocab = F.broadcast(cat.vocabulary.select("tag_id", "tag"))
    c2t = c2t.join(names, "category_id", "left").select(
        F.lit("category_to_tags").alias("direction"),
        F.col("category_id").alias("key"),
        F.coalesce("name", F.lit("")).alias("label"),
        "n_pairs",
        F.to_json("pairs").alias("pairs"),
    )
    t2c = t2c.join(vocab, "tag_id", "left").select(
        F.lit("tag_to_categories").alias("direction"),
        F.col("tag_id").alias("key"),
        F.coalesce("tag", F.lit("")).alias("label"),
        "n_pairs",
        F.to_json("pairs").alias("pairs"),
    )
    for name, df in (("category_to_tags", c2t), ("tag_to_categories", t2c)):
        df.write.mode("overwrite").json(f"{out}/{name}")
    written = spark.read.schema("direction string, key int, label string, n_pairs bigint, pairs string").json(
        [f"{out}/category_to_tags", f"{out}/tag_to_categories"]
    )
    return written.select("direction", "key", "label", "n_pairs")


def photo_ingest_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort photo deliveries into valid photos and a quarantine with reasons; both are written."""
    out = _out(spark, out_dir, "photo_ingest")
    checked = write_table(validation.photo_ingest_validation(Catalog(spark, data_dir).photo_files), f"{out}/checked")
    write_table(checked.where(F.col("reason").isNull()), f"{out}/photos")
    write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return checked


def tag_file_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every tag file; files that are not ok go to a written quarantine table."""
    out = _out(spark, out_dir, "tag_file_validation")
    checked = write_table(validation.tag_file_validation(Catalog(spark, data_dir).tag_files), f"{out}/checked")
    write_table(checked.where(~F.col("ok")), f"{out}/quarantine")
    return checked


def score_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every classifier output row; invalid rows go to a written quarantine table."""
    out = _out(spark, out_dir, "score_validation")
    checked = write_table(score_ops.score_validation(Catalog(spark, data_dir).class_scores), f"{out}/checked")
    write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return checked


def tag_file_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Merge a delivery of tag files into a current tags table holding each item's latest tag list.

    ``data_dir`` holds the delivery and ``out_dir`` the table. Applying a ``batch_id`` again changes nothing.
    """
    table = VersionedTable(spark, f"{_out(spark, out_dir, 'tag_file_upsert')}/current_tags")
    files = Catalog(spark, data_dir).tag_files.where(base_name_matches("path", TAGS_PATTERN))
    deliveries = files.select(
        item_id_from_path("path", TAGS_PREFIX_LEN).alias("item_id"), "modification_time", split_lines("content").alias("tags")
    )
    return upsert(table, deliveries, ["item_id"], ["modification_time"], batch_id)


def score_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Merge a delivery of classifier runs into a current-scores table; invalid rows go to a quarantine table.

    ``data_dir`` holds the delivery and ``out_dir`` the table. Applying a ``batch_id`` again changes nothing.
    """
    out = _out(spark, out_dir, "score_upsert")
    scores = Catalog(spark, data_dir).class_scores
    valid = valid_probabilities("probabilities")
    write_table(scores.where(~valid), f"{out}/quarantine")
    best = argmax_struct("probabilities")
    runs = scores.where(valid).select(
        "item_id", "model", "scored_at", best["category_id"].alias("top1"), best["score"].alias("top1_score")
    )
    table = VersionedTable(spark, f"{out}/current_scores")
    return upsert(table, runs, ["item_id"], ["scored_at", "model"], batch_id)
