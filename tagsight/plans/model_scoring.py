"""The whole chain on scores of a supplied model: from photo, tag, label and model files to each category's tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsight.functions.arrays import top_k_struct
from tagsight.functions.paths import PHOTO_PATTERN, PHOTO_PREFIX_LEN
from tagsight.operators import associations as assoc
from tagsight.operators.features import DEFAULT_TARGETS
from tagsight.operators.inference import ModelLoader, batch_inference
from tagsight.operators.reports import is_jpeg
from tagsight.plans.catalog import Catalog
from tagsight.plans.tables import write_table
from tagsight.plans.training import ForestRun, model_report
from tagsight.session import work_path
from tagsight.sources.files import latest_versions, with_addresses, with_content


def byte_share_loader(weights: bytes) -> ModelLoader:
    """Loader of a linear model whose input is the share of each byte value in a photo's bytes.

    ``weights`` holds a bias and 256 weights for every category, as little-endian 32-bit floats.
    """

    def load():
        import numpy as np

        table = np.frombuffer(weights, "<f4").reshape(-1, 257).astype("float64")

        def model(contents):
            shares = np.zeros((len(contents), 256))
            for i, content in enumerate(contents):
                if len(content):
                    shares[i] = np.bincount(np.frombuffer(content, np.uint8), minlength=256) / len(content)
            logits = shares @ table[:, 1:].T + table[:, 0]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            return odds / odds.sum(axis=1, keepdims=True)

        return model

    return load


def model_scored_associations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, targets: Sequence[int] = DEFAULT_TARGETS
) -> DataFrame:
    """Score every tagged photo with the newest of ``model_files`` and report each confident category's tags.

    Written below ``out_dir``: ``unreadable`` photos (no JPEG start), ``scored_items`` with tag ids and the top five,
    ``tag_categories``, and the forests of ``targets`` with their ``report``.
    """
    out, cat = out_dir or work_path(spark, "model_scored_associations"), Catalog(spark, data_dir)
    # a model file is about 1 MB, whatever the number of photos
    weights = cat.tables.table("model_files").agg(F.max_by("content", F.struct("modification_time", "path"))).first()[0]
    checked = with_addresses(cat.photo_files).withColumn("readable", is_jpeg("content"))
    versions = latest_versions(checked, PHOTO_PATTERN, ("readable", "address"), PHOTO_PREFIX_LEN)
    tagged = write_table(cat.tagged.join(versions, ["item_id", "path"]), f"{out}/tagged")
    write_table(tagged.where(~F.col("readable")).select("item_id", "path", "length"), f"{out}/unreadable")

    photos = with_content(tagged.where("readable"), cat.photo_files)
    probabilities = batch_inference(photos, byte_share_loader(bytes(weights)), keep=("item_id", "path", "tag_ids"))
    scored = probabilities.select("item_id", "path", "tag_ids", top_k_struct("probabilities", cat.k).alias("top"))
    scored = write_table(scored, f"{out}/scored_items")
    write_table(assoc.tag_categories(assoc.tag_category_pairs(scored, assoc.TAG_TO_CATEGORIES_MIN_SCORE)), f"{out}/tag_categories")
    own = Catalog(spark, data_dir, built={"scored": scored})
    if not scored.isEmpty():
        run = ForestRun(own, targets)
        run.save(f"{out}/models")
        write_table(model_report(run), f"{out}/report")

    pairs = assoc.tag_category_pairs(scored, assoc.CATEGORY_TO_TAGS_MIN_SCORE)
    counts = pairs.groupBy("category_id", "tag_id").agg(F.count("*").alias("n_pairs"), F.avg("score").alias("mean_score"))
    listed = counts.withColumn("all", F.sum("n_pairs").over(Window.partitionBy("category_id"))).where(F.col("all") > assoc.MIN_PAIRS)
    named = listed.join(cat.class_names.select("category_id", "name"), "category_id", "left")
    named = named.join(F.broadcast(cat.vocabulary.select("tag_id", "tag")), "tag_id")
    return named.select("category_id", F.coalesce("name", F.lit("")).alias("name"), "tag_id", "tag", "n_pairs", "mean_score")
