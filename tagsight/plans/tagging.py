"""Jobs that relate tags to all that the classifier sees on a photo: tags that mean the same, and tags for untagged photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.operators.features import hash_split
from tagsight.operators.scores import current_probabilities
from tagsight.operators.tag_profiles import alike_tags, fit_guesser, guess_tags, tag_pair_sums
from tagsight.plans.catalog import Catalog
from tagsight.plans.duckdb_sql import EVERYTHING, TAG_TEXT
from tagsight.plans.tables import write_table
from tagsight.session import work_path


def _tagged(cat: Catalog) -> DataFrame:
    """(item_id, tag_ids): photos with known tags, each tag once."""
    return cat.tagged.dropDuplicates(["item_id"]).select("item_id", F.array_distinct("tag_ids").alias("tag_ids"))


def tag_synonyms(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5, min_items: int = 3) -> DataFrame:
    """(tag_id, rank, tag, synonym_id, synonym, similarity, n_both): tags whose photos look alike to the classifier.

    Photos with both tags don't count in a comparison, so tags aren't alike for being used together.
    """
    out, cat = out_dir or work_path(spark, "tag_synonyms"), Catalog(spark, data_dir)
    vocabulary = write_table(cat.vocabulary.select("tag_id", "tag"), f"{out}/vocabulary")
    items = write_table(_tagged(cat).join(current_probabilities(cat.class_scores), "item_id"), f"{out}/items")
    counts = items.select(F.explode("tag_ids").alias("tag_id")).groupBy("tag_id").count()
    usual = sorted(r.tag_id for r in counts.where(F.col("count") > min_items).collect())  # at most the vocabulary
    alike = alike_tags(write_table(tag_pair_sums(items, usual), f"{out}/pair_sums"), k, min_items)
    named = alike.join(F.broadcast(vocabulary), "tag_id").join(F.broadcast(vocabulary.toDF("synonym_id", "synonym")), "synonym_id")
    return write_table(named.select("tag_id", "rank", "tag", "synonym_id", "synonym", "similarity", "n_both"), f"{out}/synonyms")


def photo_auto_tagging(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """(item_id, part, rank, tag_id, tag, score, hit): tags proposed for photos by what the classifier sees on them.

    The model learns from the training part of the tagged photos. It guesses for the others, where ``hit`` says whether the
    owner gave the tag, and for photos without a known tag. The model, the guesses, and a report of the mean hits, beside those
    of the tags most frequent in training, are written below ``out_dir``.
    """
    out, cat = out_dir or work_path(spark, "photo_auto_tagging"), Catalog(spark, data_dir)
    vocabulary = write_table(cat.vocabulary.select("tag_id", "tag"), f"{out}/vocabulary")
    scored = cat.photos.select("item_id").distinct().join(current_probabilities(cat.class_scores), "item_id")
    items = hash_split(scored.join(_tagged(cat), "item_id", "left"), by_item=True)
    part = F.when(F.col("tag_ids").isNull(), "untagged").otherwise(F.col("part"))
    items = write_table(items.select("item_id", part.alias("part"), "tag_ids", "probabilities"), f"{out}/items")
    model = fit_guesser(items.where("part = 'train'"))
    learned = [(int(t), float(u), c.tolist()) for t, u, c in zip(model.tag_ids, model.usual, model.chances.T, strict=True)]
    write_table(spark.createDataFrame(learned, "tag_id int, usual double, chances array<double>"), f"{out}/model")

    others = items.where("part != 'train'")
    guessed = others.select("item_id", "part", "tag_ids", F.posexplode(guess_tags(others, model, k)).alias("at", "guess"))
    hit = F.when(F.col("part") == "test", F.array_contains("tag_ids", F.col("guess.tag_id")))
    rows = guessed.select("item_id", "part", (F.col("at") + 1).alias("rank"), "guess.tag_id", "guess.score", hit.alias("hit"))
    rows = rows.join(F.broadcast(vocabulary), "tag_id").select("item_id", "part", "rank", "tag_id", "tag", "score", "hit")
    rows = write_table(rows, f"{out}/guesses")

    usual = [int(t) for _, t in sorted(zip(-model.usual, model.tag_ids, strict=True))[:k]]
    baseline = F.size(F.array_intersect("tag_ids", F.array(*map(F.lit, usual)).cast("array<int>")))
    tested = items.where("part = 'test'").agg(F.count("*").alias("n_test"), F.avg(baseline).alias("mean_baseline_hits"))
    hits = rows.agg(F.count_if("hit").alias("hits"))
    report = tested.join(F.broadcast(hits)).select("n_test", F.try_divide("hits", "n_test").alias("mean_hits"), "mean_baseline_hits")
    write_table(report, f"{out}/report")
    return rows


# Every pair of tags over all items, which only small tables allow.
TAG_SYNONYMS = EVERYTHING + r"""
, item_tags AS (SELECT DISTINCT item_id, tag_id FROM scored_tags),
scores AS (SELECT item_id, category_id, score FROM cat_scores WHERE item_id IN (SELECT item_id FROM item_tags)),
overall AS (SELECT category_id, avg(score) AS mean FROM scores GROUP BY category_id),
usual AS (SELECT tag_id, list(item_id) AS items FROM item_tags GROUP BY tag_id HAVING count(*) > 3),
sides AS (
  SELECT a.tag_id AS a, b.tag_id AS b, len(list_intersect(a.items, b.items)) AS n_both,
         list_filter(a.items, lambda i: NOT list_contains(b.items, i)) AS only_a
  FROM usual a JOIN usual b ON a.tag_id <> b.tag_id WHERE len(a.items) - n_both > 3 AND len(b.items) - n_both > 3
),
profiles AS (
  SELECT a, b, n_both, category_id, avg(score) - any_value(mean) AS value
  FROM (SELECT a, b, n_both, unnest(only_a) AS item_id FROM sides) JOIN scores USING (item_id) JOIN overall USING (category_id)
  GROUP BY ALL
),
alike AS (
  SELECT x.a, x.b, any_value(x.n_both) AS n_both,
         CASE WHEN least(max(abs(x.value)), max(abs(y.value))) <= 1e-12 THEN 0
              ELSE round(sum(x.value * y.value) / sqrt(sum(x.value ** 2) * sum(y.value ** 2)), 6) END AS similarity
  FROM profiles x JOIN profiles y ON x.a = y.b AND x.b = y.a AND x.category_id = y.category_id GROUP BY x.a, x.b
)
SELECT a AS tag_id, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b)::INTEGER AS rank,
       """ + TAG_TEXT.format("v.tag") + " AS tag, b AS synonym_id, " + TAG_TEXT.format("w.tag") + r""" AS synonym, similarity, n_both
FROM alike JOIN vocab v ON v.tag_id = a JOIN vocab w ON w.tag_id = b QUALIFY rank <= 5
"""
