"""The named input tables: a folder with one ``<name>.parquet`` each, or DataFrames that are at hand."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tagsight.sources.files import read_file_listing
from tagsight.sources.labels import read_label_file


class TableSet:
    """Lazy access to tables: ``TableSet(spark, folder).table("tag_files")``.

    Instead of a folder, a mapping from names to DataFrames may be given; every query takes either.
    """

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame]):
        self.spark = spark
        self.source = source.rstrip("/") if isinstance(source, str) else source

    def table(self, name: str) -> DataFrame:
        if isinstance(self.source, str):
            return self.spark.read.parquet(f"{self.source}/{name}.parquet")
        return self.source[name]


def tables_from_files(
    spark: SparkSession,
    photos: str,
    tags: str,
    synsets: str,
    class_map: str,
    scores: DataFrame | None = None,
    models: str | None = None,
) -> dict[str, DataFrame]:
    """The input tables from delivered files: globs of photos, tag files and model files, and the two label files' paths."""
    tables = {
        "photo_files": read_file_listing(spark, photos),
        "tag_files": read_file_listing(spark, tags),
        "synset_lines": read_label_file(spark, synsets),
        "class_map_lines": read_label_file(spark, class_map),
    }
    if scores is not None:
        tables["class_scores"] = scores
    if models is not None:
        tables["model_files"] = read_file_listing(spark, models)
    return tables
