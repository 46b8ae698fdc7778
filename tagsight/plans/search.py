"""Text search over photos by their owners' tags and the names of what the classifier sees."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsight.functions.text import split_lines
from tagsight.plans.catalog import Catalog
from tagsight.plans.duckdb_sql import CLASS_NAMES, TAG_FILE_UPSERT, TOP5_CTE
from tagsight.plans.tables import latest_by_key, open_buckets, write_buckets, write_table
from tagsight.session import ship_package, work_path

MIN_SCORE = 0.2
WORD = r"[\p{L}\p{M}\p{N}]+"
PHOTOS_A_BUCKET = 250_000
# Up to so many words of queries (some 100 MB) are sent to all executors; more are joined with a shuffle.
BROADCAST_WORDS = 1_000_000
# So few different words are looked up in the sorted buckets, of which all other pages are skipped.
LOOKED_UP_WORDS = 200


def folded(text: str) -> str:
    """Composed characters in lower case."""
    return unicodedata.normalize("NFC", text).lower()


def words_of(text: Column) -> Column:
    """The runs of letters, marks and numbers in ``text``, in lower case; bytes that aren't valid UTF-8 separate words."""

    # Spark has no function for Unicode composition.
    @F.pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(folded, na_action="ignore")

    return F.regexp_extract_all(fold(F.make_valid_utf8(text)), F.lit(WORD), F.lit(0))


def photo_words(cat: Catalog, min_score: float = MIN_SCORE) -> DataFrame:
    """(item_id, words) of every photo: its latest tags, and the names of its top categories above ``min_score``."""
    files = latest_by_key(cat.tag_file_versions, ["item_id"], ["modification_time", "path"])
    names = cat.class_names.agg(F.map_from_entries(F.collect_list(F.struct("category_id", "name")))).scalar()
    top = [F.try_element_at("top", F.lit(i + 1)) for i in range(cat.k)]
    seen = F.array(*[F.when(c["score"] > min_score, F.try_element_at(names, c["category_id"])) for c in top])
    photos = cat.photos.select("item_id").distinct()
    rows = photos.join(files.select("item_id", split_lines("content").alias("tags")), "item_id", "left").join(cat.top, "item_id", "left")
    # lines keep words of different tags apart
    text = F.concat_ws("\n", F.array_compact(F.coalesce("tags", F.array().cast("array<string>"))), F.array_compact(seen))
    return rows.select("item_id", words_of(text).alias("words"))


class PhotoIndex:
    """The search index below ``root``: for each photo its words and how often they occur.

    Photos are dealt to buckets, and each bucket is sorted by word. So a bucket finds its photos' scores and its best photos by
    itself, and of these only a few for each query leave it, however common a word is.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, photos: DataFrame, n_buckets: int) -> None:
        """Index ``photos`` (item_id, words) with different ids."""
        ship_package(self.spark)
        each = photos.select("item_id", F.size("words").cast("long").alias("length"), F.explode("words").alias("word"))
        counted = each.groupBy("item_id", "length", "word").agg(F.count("*").alias("times"))
        postings = write_buckets(counted, f"{self.root}/postings", "item_id", n_buckets, "word")
        write_table(postings.groupBy("word").agg(F.count("*").alias("photos")), f"{self.root}/words")
        lengths = postings.groupBy("item_id").agg(F.first("length").alias("length"))
        totals = lengths.agg(F.count("*").alias("photos"), F.avg("length").alias("length"), F.lit(n_buckets).alias("buckets"))
        write_table(totals, f"{self.root}/totals")

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """(query, rank, item_id, score): the ``k`` best photos for each different ``query``, ties to the smaller id.

        A photo needs one of a query's words. Rare words count more, and so do words that make up more of a photo's text.
        """
        ship_package(self.spark)
        totals = self.spark.read.parquet(f"{self.root}/totals").first()
        asked = queries.where(F.col("query").isNotNull()).select("query").distinct()
        asked = asked.select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
        rarity = F.log1p((totals.photos - F.col("photos") + 0.5) / (F.col("photos") + 0.5))
        asked = asked.join(self.spark.read.parquet(f"{self.root}/words"), "word").select("query", "word", rarity.alias("rarity"))
        asked = write_table(asked, work_path(self.spark, "asked"))
        postings = open_buckets(self.spark, f"{self.root}/postings", "item_id", totals.buckets, "word")
        words = [r.word for r in asked.select("word").distinct().limit(LOOKED_UP_WORDS + 1).collect()]
        if len(words) <= LOOKED_UP_WORDS:
            postings = postings.where(F.col("word").isin(words))
        hits = postings.join(F.broadcast(asked) if asked.count() <= BROADCAST_WORDS else asked, "word")
        share = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(totals.length))
        scores = hits.groupBy("item_id", "query").agg(F.round(F.sum(F.col("rarity") * share), 6).alias("score"))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "item_id"))
        return scores.withColumn("rank", place).where(F.col("rank") <= k).select("query", "rank", "item_id", "score")


def category_queries(cat: Catalog) -> DataFrame:
    """Each of the categories' names as a query."""
    part = F.explode(F.transform(F.split("name", ","), lambda name: F.trim(name)))
    return cat.class_names.select(part.alias("query")).distinct()


def photo_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, queries: DataFrame | None = None, k: int = 10
) -> DataFrame:
    """Index all photos below ``out_dir`` and find the best ones for each of ``queries``, by default the categories' names.

    ``PhotoIndex(spark, out_dir).search(...)`` answers further queries from the written index.
    """
    cat, index = Catalog(spark, data_dir), PhotoIndex(spark, out_dir or work_path(spark, "photo_search"))
    index.write(photo_words(cat), 8 + cat.photo_files.count() // PHOTOS_A_BUCKET)
    return index.search(category_queries(cat) if queries is None else queries, k)


PHOTO_SEARCH = "WITH up AS (" + TAG_FILE_UPSERT + "), cn AS (" + CLASS_NAMES + ")," + TOP5_CTE + r"""
, photos AS (
  SELECT DISTINCT substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 3) AS item_id
  FROM photo_files WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^im.*\.jpg$')
),
texts AS (
  SELECT item_id, unnest(tags) AS text FROM up
  UNION ALL SELECT item_id, name FROM top5 JOIN cn USING (category_id) WHERE score > 0.2
),
words AS (
  SELECT item_id, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{M}\p{N}]+')) AS word
  FROM texts JOIN photos USING (item_id)
),
postings AS (SELECT item_id, word, count(*) AS f FROM words GROUP BY ALL),
lengths AS (SELECT item_id, count(*) AS l FROM words GROUP BY ALL),
totals AS (SELECT count(*) AS n, avg(l) AS a FROM lengths),
photos_with AS (SELECT word, count(*) AS d FROM postings GROUP BY ALL),
queries AS (SELECT DISTINCT trim(unnest(string_split(name, ','))) AS query FROM cn),
asked AS (SELECT DISTINCT query, unnest(regexp_extract_all(lower(nfc_normalize(query)), '[\p{L}\p{M}\p{N}]+')) AS word FROM queries),
scores AS (
  SELECT query, item_id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)), 6) AS score
  FROM asked JOIN postings USING (word) JOIN photos_with USING (word) JOIN lengths USING (item_id), totals GROUP BY ALL
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, item_id)::INTEGER AS rank, item_id, score
FROM scores QUALIFY rank <= 10
"""
