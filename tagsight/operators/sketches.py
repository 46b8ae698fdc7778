"""Approximate summaries that combine map-side in bounded memory per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsight.functions.text import from_latin1
from tagsight.functions.time import utc_month

# MinHash signature length and LSH band height (128 bands of 4 rows): a pair with Jaccard 0.6 misses every
# band with probability (1 - 0.6**4)**128 < 2e-8, and the estimate's standard error is at most 0.022.
MINHASH_SIZE = 512
LSH_ROWS = 4


def approx_distinct_tags_monthly(tags: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(month, n_distinct, n_occurrences): HyperLogLog++ distinct tags and exact occurrences per UTC month."""
    by_month = tags.where(F.col("tag").isNotNull()).withColumn("month", utc_month("modification_time"))
    return by_month.groupBy("month").agg(
        F.approx_count_distinct("tag", rsd).alias("n_distinct"), F.count(F.lit(1)).alias("n_occurrences")
    )


def heavy_hitters(tags: DataFrame, share: float = 0.001) -> DataFrame:
    """(tag, est_n): tags with at least ``share`` of all occurrences, from one pass with a frequent-items sketch.

    ``est_n`` is never below the true count and exceeds it by at most a tenth of the wanted share, so no tag with less
    than nine tenths of that share appears. The sketch's size follows from ``share`` alone. It holds each tag's bytes
    as Latin-1 characters, which keeps tags apart that aren't valid UTF-8.
    """
    # The error is at most 3.5 / tracked of all occurrences; fewer than 1.2 / share tags can reach nine tenths of it.
    tracked, most = math.ceil(35 / share), math.ceil(1.2 / share)
    pieces = tags.where(F.col("tag").isNotNull()).select(F.decode(F.col("tag").cast("binary"), "ISO-8859-1").alias("piece"))
    found = pieces.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(piece, {most}, {tracked})").alias("top"))
    counted = found.select("total", F.inline("top").alias("piece", "est_n"))
    return counted.where(F.col("est_n") >= share * F.col("total")).select(from_latin1("piece").alias("tag"), "est_n")


def approx_score_quantiles(exploded: DataFrame, min_rows: int = 10, accuracy: int = 10000) -> DataFrame:
    """(category_id, n, p50, p90) per category with >= ``min_rows`` top-five rows (rank error 1/accuracy)."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    agg = exploded.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.where(F.col("n") >= min_rows).select(
        "category_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def minhash_signatures(item_tags: DataFrame, size: int = MINHASH_SIZE) -> DataFrame:
    """(tag_id, sig): per tag the minimum of ``size`` independent hashes over its items.

    The minima are plain aggregates per (tag, hash index), combined map-side, so a tag's item set is
    never materialised; each tag's signature then gathers exactly ``size`` values.
    """
    pairs = item_tags.select("tag_id", "item_id")
    hashed = pairs.select("tag_id", F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda k: F.xxhash64(k, F.col("item_id")))
    ).alias("k", "h"))
    mins = hashed.groupBy("tag_id", "k").agg(F.min("h").alias("h"))
    sig = mins.groupBy("tag_id").agg(F.array_sort(F.collect_list(F.struct("k", "h"))).alias("_s"))
    return sig.select("tag_id", F.transform("_s", lambda e: e["h"]).alias("sig"))


def similar_tags(
    signatures: DataFrame, min_estimate: float = 0.45, rows: int = LSH_ROWS, size: int = MINHASH_SIZE
) -> DataFrame:
    """(tag_a, tag_b, est_jaccard): candidate pairs from LSH bands, kept when the estimate >= ``min_estimate``.

    Two tags become candidates when all ``rows`` values of some band agree, an equi-join on the band
    hash over small (tag, band, hash) rows. Candidate id pairs are deduplicated before the signatures
    are attached; the signature table has one row per vocabulary tag, so it is bounded by the
    vocabulary size. The estimate is the share of equal signature positions.
    """
    n_bands = size // rows
    bands = signatures.select(
        "tag_id",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
        ).alias("band", "bh"),
    )
    a = bands.select(F.col("tag_id").alias("tag_a"), "band", "bh")
    b = bands.select(F.col("tag_id").alias("tag_b"), "band", "bh")
    cand = a.join(b, ["band", "bh"]).where(F.col("tag_a") < F.col("tag_b")).select("tag_a", "tag_b").distinct()
    sig_a = F.broadcast(signatures.select(F.col("tag_id").alias("tag_a"), F.col("sig").alias("sa")))
    sig_b = F.broadcast(signatures.select(F.col("tag_id").alias("tag_b"), F.col("sig").alias("sb")))
    pairs = cand.join(sig_a, "tag_a").join(sig_b, "tag_b")
    same = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    est = (same / F.lit(float(size))).alias("est_jaccard")
    return pairs.select("tag_a", "tag_b", est).where(F.col("est_jaccard") >= min_estimate)
