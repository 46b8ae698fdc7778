"""The common intermediate DataFrames of the photo/tag/score tables, built lazily once per query.

Every plan function starts from a ``Catalog`` over a folder holding ``photo_files``, ``tag_files``,
``class_scores``, ``synset_lines`` and ``class_map_lines`` parquet tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagsight.functions.paths import PHOTO_PATTERN, PHOTO_PREFIX_LEN, TAGS_PATTERN, TAGS_PREFIX_LEN
from tagsight.operators import associations, items, scores, tags
from tagsight.plans.tables import latest_by_key
from tagsight.sources import labels
from tagsight.sources.files import latest_versions, with_addresses
from tagsight.sources.tables import TableSet


class Catalog:
    """Lazily built intermediates; each property is a DataFrame (nothing runs until an action)."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | Mapping[str, DataFrame],
        vocabulary_size: int = tags.VOCABULARY_SIZE,
        k: int = scores.TOP_K,
        built: Mapping[str, DataFrame] | None = None,
    ):
        """``built`` gives intermediates that exist already, such as written tables, by the names of their properties."""
        self.spark = spark
        self.data_dir = data_dir
        self.tables = TableSet(spark, data_dir)
        self.vocabulary_size = vocabulary_size
        self.k = k
        for name, table in (built or {}).items():
            setattr(self, name, table)

    # raw tables
    @cached_property
    def photo_files(self) -> DataFrame:
        return self.tables.table("photo_files")

    @cached_property
    def tag_files(self) -> DataFrame:
        return self.tables.table("tag_files")

    @cached_property
    def class_scores(self) -> DataFrame:
        return self.tables.table("class_scores")

    @cached_property
    def synset_lines(self) -> DataFrame:
        return self.tables.table("synset_lines")

    @cached_property
    def class_map_lines(self) -> DataFrame:
        return self.tables.table("class_map_lines")

    # tags
    @cached_property
    def tag_file_versions(self) -> DataFrame:
        """Latest version of every 'tags*.txt' path: (item_id, path, modification_time, content)."""
        return latest_versions(
            self.tag_files, TAGS_PATTERN, columns=("modification_time", "content"), prefix_len=TAGS_PREFIX_LEN
        )

    @cached_property
    def tags(self) -> DataFrame:
        """(item_id, path, pos, tag), with one null row for files without lines."""
        return tags.explode_tags(self.tag_file_versions, keep_empty=True)

    @cached_property
    def tag_counts(self) -> DataFrame:
        return tags.tag_counts(self.tags)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return tags.tag_vocabulary(self.tag_counts, self.vocabulary_size)

    @cached_property
    def encoded(self) -> DataFrame:
        """(item_id, path, tag_ids), one row per item: of several paths with one id, the latest file counts."""
        files = latest_by_key(self.tag_file_versions, ["item_id"], ["modification_time", "path"])
        return tags.encode_tags(tags.explode_tags(files, keep_empty=True), self.vocabulary)

    # photos and scores
    @cached_property
    def photos(self) -> DataFrame:
        """Latest version of every 'im*.jpg' path: (item_id, path, modification_time, length)."""
        return latest_versions(
            self.photo_files, PHOTO_PATTERN, columns=("modification_time", "length"), prefix_len=PHOTO_PREFIX_LEN
        )

    @cached_property
    def photo_addresses(self) -> DataFrame:
        """(item_id, path, modification_time, address) of every photo's latest version, to fetch its bytes with."""
        return latest_versions(with_addresses(self.photo_files), PHOTO_PATTERN, ("address",), PHOTO_PREFIX_LEN)

    @cached_property
    def current(self) -> DataFrame:
        """(item_id, model, scored_at, top) of every item's current valid score."""
        return scores.current_top_k(self.class_scores, self.k)

    @cached_property
    def top(self) -> DataFrame:
        return self.current.select("item_id", "top")

    # items
    @cached_property
    def joined(self) -> DataFrame:
        return items.join_images_tags(self.photos, self.encoded)

    @cached_property
    def tagged(self) -> DataFrame:
        return items.filter_tagged(self.joined)

    @cached_property
    def scored(self) -> DataFrame:
        """Scored items: a photo, a tag file with a known tag and a current score."""
        return items.scored_items(self.tagged, self.top)

    @cached_property
    def pairs(self) -> DataFrame:
        return associations.tag_category_pairs(self.scored)

    # labels
    @cached_property
    def synset_names(self) -> DataFrame:
        return labels.synset_names(self.synset_lines)

    @cached_property
    def class_synsets(self) -> DataFrame:
        return labels.class_synsets(self.class_map_lines)

    @cached_property
    def class_names(self) -> DataFrame:
        return labels.class_names(self.class_synsets, self.synset_names)
