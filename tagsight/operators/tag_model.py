"""One model that names an item's category from its tags alone."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsight.operators.features import to_vector


def with_tag_vector(items: DataFrame, width: int) -> DataFrame:
    """Adds ``features``: 1.0 at each distinct tag id."""
    indices = F.array_sort(F.array_distinct("tag_ids"))
    rows = items.withColumn("indices", indices).withColumn("values", F.transform("indices", lambda _: F.lit(1.0)))
    return rows.withColumn("size", F.lit(width)).withColumn("features", to_vector()).drop("indices", "values", "size")


def fit_tag_model(train: DataFrame, smoothing: float = 0.1) -> tuple[NaiveBayesModel, list[int], int] | None:
    """(model, categories, most frequent category) from ``features`` and ``category_id``; None without rows.

    Categories are numbered by their place in the list, which is as long as the classifier has categories. Fitting sums
    counts, so the same rows always give the same model.
    """
    counts = {r.category_id: r["n"] for r in train.groupBy("category_id").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    categories = sorted(counts)
    label = (F.array_position(F.array(*map(F.lit, categories)), F.col("category_id")) - 1).cast("double")
    model = NaiveBayes(smoothing=smoothing).fit(train.select("features", label.alias("label")))
    return model, categories, min(counts, key=lambda c: (-counts[c], c))


def name_categories(model: NaiveBayesModel, categories: list[int], items: DataFrame) -> DataFrame:
    """Adds ``predicted`` and the model's ``probability`` for it; equal probabilities give the lower category."""
    scored = model.transform(items).withColumn("_p", vector_to_array("probability")).drop("probability", "rawPrediction", "prediction")
    best = scored.withColumn("probability", F.array_max("_p"))
    place = F.array_position("_p", F.col("probability")).cast("int")
    return best.withColumn("predicted", F.element_at(F.array(*map(F.lit, categories)), place)).drop("_p")
