"""Photos that look alike to the classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.operators.scores import current_probabilities
from tagsight.operators.vector_index import LIST_SIZE, nearest_vectors
from tagsight.plans.catalog import Catalog
from tagsight.session import work_path


def similar_photos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10, list_size: int = LIST_SIZE
) -> DataFrame:
    """(item_id, rank, neighbour_id, similarity): the ``k`` photos whose current scores are most like a photo's own.

    Photos with identical scores, such as all copies of a placeholder, stand in the result once, under their smallest id.
    The index is written below ``out_dir``.
    """
    groups = current_probabilities(Catalog(spark, data_dir).class_scores).groupBy("probabilities").agg(F.min("item_id").alias("id"))
    found = nearest_vectors(groups.withColumnRenamed("probabilities", "vector"), out_dir or work_path(spark, "similar_photos"), k, list_size)
    return found.select(F.col("id").alias("item_id"), "rank", F.col("neighbour").alias("neighbour_id"), "similarity")


# All pairs of groups, which shows on small tables what the index should find.
SIMILAR_PHOTOS = r"""
WITH current AS (
  SELECT item_id, probabilities FROM class_scores
  WHERE len(probabilities) = 1008
    AND list_bool_and(list_transform(probabilities, lambda x: x IS NOT NULL AND NOT isnan(x)))
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY scored_at DESC, model DESC) = 1
),
groups AS (SELECT min(item_id) AS item_id, probabilities::DOUBLE[] AS p FROM current GROUP BY probabilities),
pairs AS (
  SELECT a.item_id, b.item_id AS neighbour_id,
         coalesce(nullif(list_cosine_similarity(a.p, b.p), 'nan'::DOUBLE), 0) AS similarity
  FROM groups a JOIN groups b ON a.item_id <> b.item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbour_id)::INTEGER AS rank,
       neighbour_id, similarity
FROM pairs QUALIFY rank <= 10
"""
