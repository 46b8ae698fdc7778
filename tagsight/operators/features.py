"""Observation vectors for category models, labels and reproducible splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tagsight.functions.hashing import unit_hash
from tagsight.operators.tags import VOCABULARY_SIZE

# Default target categories of the per-category models, the train share of the split and its seed.
DEFAULT_TARGETS = (330, 364)
TRAIN_WEIGHT = 0.7
SPLIT_SEED = 42

# Observation vectors on one page of a category.
PAGE_SIZE = 10_000

_VECTOR_SCHEMA = StructType([StructField("v", VectorUDT())])


def sparse_observations(scored: DataFrame, width: int = VOCABULARY_SIZE, binary: bool = False) -> DataFrame:
    """(item_id, category_id, score, size, indices, values): one row per scored item and kept category.

    indices are the item's sorted distinct tag ids; every value is the category's score (or 1.0 with
    ``binary``). Built per row, without a shuffle.
    """
    cats = scored.select("item_id", F.array_sort(F.array_distinct("tag_ids")).alias("indices"), F.inline("top"))
    value = F.lit(1.0) if binary else F.col("score")
    return cats.select(
        "item_id",
        "category_id",
        "score",
        F.lit(width).cast("int").alias("size"),
        "indices",
        F.array_repeat(value, F.size("indices")).alias("values"),
    )


def to_vector(size="size", indices="indices", values="values"):
    """A ``pyspark.ml`` sparse vector column from size/indices/values, built in the JVM."""
    sparse = F.struct(
        F.lit(0).alias("type"), F.col(size).alias("size"), F.col(indices).alias("indices"), F.col(values).alias("values")
    )
    return F.from_json(F.to_json(F.struct(sparse.alias("v"))), _VECTOR_SCHEMA)["v"]


def dense_observations(observations: DataFrame) -> DataFrame:
    """(item_id, category_id, features): the dense form of each row's own sparse vector."""
    dense = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda i: F.when(F.array_contains("indices", i), F.col("score")).otherwise(F.lit(0.0)),
    )
    return observations.select("item_id", "category_id", dense.alias("features"))


def one_vs_rest_labels(observations: DataFrame, targets: Sequence[int] = DEFAULT_TARGETS) -> DataFrame:
    """Every observation once per target, labelled 1.0 when its category is the target."""
    t = F.explode(F.array(*[F.lit(int(x)) for x in targets]).cast("array<int>")).alias("target")
    labelled = observations.select(t, "*")
    return labelled.withColumn("label", (F.col("category_id") == F.col("target")).cast("double"))


def split_key(by_item: bool = False):
    """The split key: item_id, or item_id || ':' || category_id."""
    if by_item:
        return F.col("item_id")
    return F.concat_ws(":", F.col("item_id"), F.col("category_id").cast("string"))


def hash_split(
    observations: DataFrame, by_item: bool = False, seed: int = SPLIT_SEED, train_weight: float = TRAIN_WEIGHT
) -> DataFrame:
    """Adds u (a reproducible hash of the key in [0,1)) and part ('train' when u < train_weight)."""
    u = unit_hash(split_key(by_item), seed)
    with_u = observations.withColumn("u", u)
    return with_u.withColumn("part", F.when(F.col("u") < train_weight, "train").otherwise("test"))


def leak_free_split(observations: DataFrame, seed: int = SPLIT_SEED, train_weight: float = TRAIN_WEIGHT) -> DataFrame:
    """(item_id, part, n_rows): all rows of an item on one side of the split."""
    counts = observations.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    split = hash_split(counts, by_item=True, seed=seed, train_weight=train_weight)
    return split.select("item_id", "part", "n_rows")


def category_vector_pages(observations: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """(category_id, page, n, vectors): a category's observation vectors on pages of about ``page_size``, pages from 0.

    Items are dealt to pages by a hash, so a hot category is gathered by many tasks, and no row grows with it. Vectors
    are sorted by item_id on each page. The page counts are one number for each category, at most as many as the classifier has.
    """
    sizes = observations.groupBy("category_id").agg(F.ceil(F.count("*") / page_size).alias("pages"))
    dealt = observations.join(F.broadcast(sizes), "category_id")
    page = F.pmod(F.xxhash64("item_id"), "pages").cast("int").alias("page")
    vectors = F.array_sort(F.collect_list(F.struct("item_id", "indices", "values"))).alias("vectors")
    return dealt.groupBy("category_id", page).agg(F.count("*").alias("n"), vectors)


def category_vectors(observations: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """(category_id, n, vectors): every observation vector of a category, sorted by item_id, put together from its pages."""
    pages = category_vector_pages(observations, page_size)
    whole = pages.groupBy("category_id").agg(F.sum("n").alias("n"), F.flatten(F.collect_list("vectors")).alias("vectors"))
    return whole.select("category_id", "n", F.array_sort("vectors").alias("vectors"))
