"""The corpus operators over the tables of a folder, each as a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.llm import bpe, inner_products, language, licenses, mixture, near_duplicates, neighbours, quality, secret_scan, token_counts
from tagsight.session import work_path
from tagsight.sources.tables import TableSet


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def byte_bpe_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_scan(TableSet(spark, data_dir).table("documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(TableSet(spark, data_dir).table("documents"), work_path(spark, "near-duplicates"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(TableSet(spark, data_dir).table("embeddings"), F.col("vec_id") % 100 == 0)


def secret_scan_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    return secret_scan.secret_digests(TableSet(spark, data_dir).table("documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside fold 0 of 5."""
    tables = TableSet(spark, data_dir)
    return quality.quality_scores(tables.table("documents"), tables.table("labels"), ~_in_fold(5, 0), work_path(spark, "quality"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside fold 2 of 4."""
    return language.language_predictions(TableSet(spark, data_dir).table("documents"), ~_in_fold(4, 2))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixture.taken_words(TableSet(spark, data_dir).table("documents"), work_path(spark, "mixture"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding."""
    return inner_products.best_products(TableSet(spark, data_dir).table("embeddings"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of the bytes decoded from them."""
    return bpe.round_trip_digests(TableSet(spark, data_dir).table("documents"), byte_bpe_ranks())


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 1,024 tokens."""
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(TableSet(spark, data_dir).table("documents"), definition)
