"""Items: photos joined to their encoded tags and to their current classifier score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_images_tags(photos: DataFrame, encoded: DataFrame) -> DataFrame:
    """(item_id, path, length, tag_ids): inner equi-join of photos and encoded tag files on the item id.

    Both sides are partitioned on item_id by ``latest_versions``, so the join adds no shuffle.
    """
    tags = encoded.select("item_id", "tag_ids")
    return photos.select("item_id", "path", "length").join(tags, "item_id", "inner")


def filter_tagged(items: DataFrame) -> DataFrame:
    """Keep items with at least one known tag; applied before scoring."""
    return items.where(F.size("tag_ids") > 0)


def scored_items(tagged: DataFrame, top: DataFrame) -> DataFrame:
    """(item_id, path, length, tag_ids, top): tagged items that have a current score."""
    return tagged.join(top.select("item_id", "top"), "item_id", "inner")
