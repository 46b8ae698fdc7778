"""From raw documents to tokens: language, near-duplicates, secrets, source mix, encoding.

Each stage takes ``(spark, docs, data_dir)``. Its result is written and read again before the next one starts, so a lost
executor costs at most a part of one stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.llm import bpe, language, mixture, near_duplicates, secret_scan
from tagsight.llm.queries import byte_bpe_ranks
from tagsight.session import work_path
from tagsight.sources.tables import TableSet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers in batches of 8 MB, since a worker needs several times a batch's size."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; ``lang`` becomes the predicted one.

    The model learns from the documents that state a language. If none does, nothing can be told apart, and all stay as they are.
    """
    _with_small_batches(spark)
    model = language.fit(docs, F.lit(True))
    if not model.languages:
        return docs.select(*COLUMNS)
    seen = docs.select(*COLUMNS, language.predict(docs, model).alias("predicted")).where("predicted.accepted")
    return seen.withColumn("lang", F.col("predicted.lang")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    _with_small_batches(spark)
    return near_duplicates.first_of_each_group(docs.select(*COLUMNS), work_path(spark, "near-duplicates"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    masked = secret_scan.redact_secrets(docs.select(*COLUMNS))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out and repeat documents so that the sources reach their target weights."""
    return mixture.mixed_documents(docs.select(*COLUMNS), work_path(spark, "mixture"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (packed 32-bit integers) and their places in the text."""
    _with_small_batches(spark)
    encoded = bpe.encode_texts(docs.select(*COLUMNS), byte_bpe_ranks())
    count = (F.octet_length("encoded.ids") / 4).cast("long")
    return encoded.select("doc_id", "lang", "source", count.alias("n_tokens"), "encoded.ids", "encoded.offsets")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of each is a table in the shared work folder."""
    docs, work = TableSet(spark, data_dir).table("documents"), work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
