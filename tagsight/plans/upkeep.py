"""Counts kept current: what a delivery takes away and what it adds, instead of counting everything again."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.functions.arrays import top_k_struct, valid_probabilities
from tagsight.functions.paths import (
    PHOTO_PATTERN,
    PHOTO_PREFIX_LEN,
    TAGS_PATTERN,
    TAGS_PREFIX_LEN,
    base_name_matches,
    item_id_from_path,
)
from tagsight.operators import scores, tags
from tagsight.operators.associations import CATEGORY_TO_TAGS_MIN_SCORE
from tagsight.plans.tables import N_PARTS, BatchLog, VersionedTable, latest_by_key
from tagsight.sources.tables import TableSet

# Deliveries between two merges of the logs.
COMPACT_EVERY = 50

# The rows kept of each table: their columns, and the columns that name a row and order its versions.
_KEPT = {
    "photos": ("item_id string, path string, modification_time timestamp", ["item_id", "path"], ["modification_time"]),
    "tags": ("item_id string, path string, modification_time timestamp, content binary", ["item_id", "path"], ["modification_time"]),
    "scores": (
        "item_id string, model string, scored_at timestamp, top array<struct<category_id:int,score:double>>",
        ["item_id"],
        ["scored_at", "model"],
    ),
}


def _named(files: DataFrame, pattern: str, prefix_len: int) -> DataFrame:
    named = files.where(base_name_matches("path", pattern)).withColumn("item_id", item_id_from_path("path", prefix_len))
    return named.where(F.col("item_id").isNotNull())


def _delivered(tables: TableSet) -> dict[str, DataFrame]:
    """The delivery's rows in the layout of the kept tables; photo bytes and unused probabilities stay behind."""
    valid = tables.table("class_scores").where(valid_probabilities("probabilities") & F.col("item_id").isNotNull())
    return {
        "photos": _named(tables.table("photo_files"), PHOTO_PATTERN, PHOTO_PREFIX_LEN).select("item_id", "path", "modification_time"),
        "tags": _named(tables.table("tag_files"), TAGS_PATTERN, TAGS_PREFIX_LEN).select("item_id", "path", "modification_time", "content"),
        "scores": valid.select("item_id", "model", "scored_at", top_k_struct("probabilities", scores.TOP_K).alias("top")),
    }


def pair_counts(photos: DataFrame, tag_files: DataFrame, current_scores: DataFrame) -> DataFrame:
    """(category_id, tag, n): the confident pairs of the given items, of all tags and not only those of a vocabulary.

    An item's tags are those of its latest file, and they count once for each of its photo files.
    """
    shown = photos.groupBy("item_id").agg(F.count("*").alias("n_photos"))
    lines = tags.explode_tags(latest_by_key(tag_files, ["item_id"], ["modification_time", "path"])).select("item_id", "tag")
    confident = current_scores.select("item_id", F.inline("top")).where(F.col("score") > CATEGORY_TO_TAGS_MIN_SCORE)
    pairs = lines.join(shown, "item_id").join(confident, "item_id")
    return pairs.groupBy("category_id", "tag").agg(F.sum("n_photos").alias("n"))


def _change(before: DataFrame, after: DataFrame) -> DataFrame:
    keys = [c for c in after.columns if c != "n"]
    signed = after.unionByName(before.withColumn("n", -F.col("n")))
    return signed.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def _sums(*keys: str):
    return lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))


class KeptCounts:
    """Tag counts, vocabulary and tag/category association counts below ``out_dir``, brought up to date by deliveries.

    Photo names, tag files and scores are kept as logs in ``n_parts`` parts by item id. A delivery reads only the parts of
    its own items, subtracts what these items gave before and adds what they give now. Pairs are counted for all tags, so
    a tag that enters the vocabulary brings its counts along and no item has to be read for it.

    The new association counts are committed last. A delivery that failed earlier can be applied again, or another one
    instead: it writes over everything that the failed one left.
    """

    def __init__(self, spark: SparkSession, out_dir: str, n_parts: int = N_PARTS, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.compact_every = compact_every
        self.kept = {
            name: BatchLog(
                spark, f"{out_dir}/{name}", schema, lambda rows, key=key, order=order: latest_by_key(rows, key, [*order, "batch_id"]),
                ["item_id"], n_parts,
            )
            for name, (schema, key, order) in _KEPT.items()
        }
        self.tag_changes = BatchLog(spark, f"{out_dir}/tag_changes", "tag string, n bigint", _sums("tag"))
        self.pair_changes = BatchLog(
            spark, f"{out_dir}/pair_changes", "category_id int, tag string, n bigint", _sums("category_id", "tag")
        )
        self.associations = VersionedTable(spark, f"{out_dir}/association_counts")

    def tag_counts(self, upto: int | None = None) -> DataFrame:
        """(tag, n): occurrences of every tag in the latest versions of all tag files."""
        upto = self.associations.head()[0] - 1 if upto is None else upto
        return self.tag_changes.read(upto).groupBy("tag").agg(F.sum("n").alias("n")).where(F.col("n") > 0)

    def _current(self, name: str, items: DataFrame, parts: list[int], upto: int) -> DataFrame:
        _, key, order = _KEPT[name]
        rows = self.kept[name].read(upto, parts).drop("batch_id").join(items, "item_id", "left_semi")
        return latest_by_key(rows, key, order)

    def apply(self, delivery: str | Mapping[str, DataFrame]) -> DataFrame:
        """Merge a delivery in; returns (category_id, tag, n_before, n_after) of the association counts that it changed."""
        number = self.associations.head()[0]
        before = self.associations.current()
        for name, rows in _delivered(TableSet(self.spark, delivery)).items():
            self.kept[name].write(rows, number)

        own = [log.read_batch(number).select("item_id") for log in self.kept.values()]
        items = own[0].unionByName(own[1]).unionByName(own[2]).distinct()
        parts = self.kept["tags"].parts_of(items)
        old, new = ({name: self._current(name, items, parts, upto) for name in _KEPT} for upto in (number - 1, number))
        count_tags = lambda files: tags.tag_counts(tags.explode_tags(files))
        self.tag_changes.write(_change(count_tags(old["tags"]), count_tags(new["tags"])), number)
        self.pair_changes.write(_change(pair_counts(*old.values()), pair_counts(*new.values())), number)

        vocabulary = tags.tag_vocabulary(self.tag_counts(number)).select("tag")
        pairs = self.pair_changes.read(number).join(F.broadcast(vocabulary), "tag")
        counts = pairs.groupBy("category_id", "tag").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
        self.associations.commit(counts, number)
        if number and self.compact_every and number % self.compact_every == 0:
            for log in (*self.kept.values(), self.tag_changes, self.pair_changes):
                log.compact(number)

        after = self.associations.current()
        before = after.limit(0) if before is None else before
        both = before.withColumnRenamed("n", "n_before").join(after.withColumnRenamed("n", "n_after"), ["category_id", "tag"], "full")
        both = both.fillna(0, ["n_before", "n_after"])
        return both.where(F.col("n_before") != F.col("n_after")).select("category_id", "tag", "n_before", "n_after")
