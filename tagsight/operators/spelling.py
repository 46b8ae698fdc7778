"""Merging the spellings of a tag: letter case, outer blanks, and composed or decomposed accents."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsight.session import ship_package

# Characters with Unicode's White_Space property, and the byte-order mark.
BLANKS = "\t\n\x0b\x0c\r \x85\xa0                　﻿"


def plain_spelling(tag: str) -> str:
    """The form that all spellings of a tag share."""
    composed = unicodedata.normalize("NFC", tag).strip(BLANKS)
    return unicodedata.normalize("NFC", composed.lower())


def _plain(tag: Column) -> Column:
    # Spark has no function for Unicode composition.
    @F.pandas_udf("string")
    def apply(tags: pd.Series) -> pd.Series:
        return tags.map(plain_spelling)

    return apply(tag)


def merged_spellings(counts: DataFrame) -> DataFrame:
    """(tag, n, canonical, n_merged) for every distinct tag line of ``counts`` (tag, n).

    ``canonical`` is the tag's most frequent line, ties to the first in byte order. Lines that aren't valid UTF-8 and
    blank ones are left out. Only distinct lines are compared, so a tag on every file counts as one row.
    """
    ship_package(counts.sparkSession)
    valid = counts.where(F.is_valid_utf8("tag"))
    keyed = valid.select("tag", "n", _plain(F.col("tag")).alias("plain")).where(F.col("plain") != "")
    best = F.min(F.struct((-F.col("n")).alias("n"), "tag"))["tag"]
    merged = keyed.groupBy("plain").agg(best.alias("canonical"), F.sum("n").alias("n_merged"))
    return keyed.join(merged, "plain").select("tag", "n", "canonical", "n_merged")
