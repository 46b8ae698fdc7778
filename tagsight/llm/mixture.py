"""Mixing sources to target weights by Pareto order sampling.

A source's target says how often each of its words is wanted on average. The whole part of that number is taken from
every document for certain. For the rest, documents are ranked by their random odds divided by their inclusion odds,
and the lowest ranks are taken until the source's remaining words are reached. The sample's size is so fixed, in words,
while a document's chance follows its inclusion probability.

The border between taken and left is found without sorting a source: ranks are counted in fine bins, and only the
documents of the bin that holds the border are put in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
BINS = 65_536


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def allocate(sizes: dict, weights: dict, most: float = 3.0) -> dict[object, float]:
    """Share the sum of all sizes by weight, with at most ``most`` times each source's own size.

    What a source at its limit leaves is shared again among the others until none is above.
    """
    left, open_, targets = float(sum(sizes.values())), dict(weights), {}
    while open_:
        total = sum(open_.values())
        full = [s for s, w in open_.items() if left * w / total > most * sizes[s]]
        if not full:
            return targets | {s: left * w / total for s, w in open_.items()}
        for source in full:
            targets[source] = most * sizes[source]
            left -= targets[source]
            del open_[source]
    return targets


def cycle_weights(sources: list, cycle: tuple[float, ...] = (5, 2, 1)) -> dict[object, float]:
    """Weights that repeat over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: cycle[i % len(cycle)] for i, source in enumerate(ordered)}


def _measures(text: Column, preference: str | None, seed: int) -> Column:
    """What the sampling needs to know of a document; the same text and id always give the same random odds."""
    draw = F.xxhash64("doc_id", text, F.lit(seed))
    chance = (F.shiftrightunsigned(draw, 12) + 0.5) / float(1 << 52)
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    return F.struct(word_count(text).alias("size"), (chance / (1 - chance)).alias("odds"), liking.alias("liking"), draw.alias("draw"))


def _rank(rate: Column) -> Column:
    """Random odds by inclusion odds."""
    inclusion = F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-12), rate * F.col("m.liking")))
    return F.col("m.odds") * (1 - inclusion) / inclusion


def _bin(rank: Column) -> Column:
    """x / (1 + x) spreads ranks from 0 to infinity over the bins."""
    return F.least(F.lit(BINS - 1), F.floor(rank / (1 + rank) * BINS)).cast("int")


def sampling_plan(measured: DataFrame, weights: dict | None, most: float) -> DataFrame:
    """One row for each source ``s``: size, target, whole copies, and ``last``, the highest rank that is still taken."""
    spark = measured.sparkSession
    sums = measured.groupBy("s").agg(F.sum("m.size").alias("size"), F.sum(F.col("m.size") * F.col("m.liking")).alias("liked")).collect()
    sizes = {r.s: r["size"] for r in sums}
    targets = allocate(sizes, weights or cycle_weights(list(sizes)), most)
    rows = []
    for r in sums:
        whole = math.floor(targets[r.s] / r["size"] + 1e-9) if r["size"] else 0
        rest = max(0.0, targets[r.s] - whole * r["size"])
        rows.append((r.s, r["size"], float(targets[r.s]), whole, rest, rest / r.liked if r.liked else 0.0))
    shares = spark.createDataFrame(rows, "s string, source_size long, target double, whole int, rest double, rate double")

    ranked = _with_plan(measured, shares).select("s", "doc_id", "m", "rest", _rank(F.col("rate")).alias("rank")).withColumn("bin", _bin(F.col("rank")))
    by_bin = ranked.groupBy("s", "bin").agg(F.sum("m.size").alias("words"), F.first("rest").alias("rest"))
    before = F.sum("words").over(Window.partitionBy("s").orderBy("bin")) - F.col("words")
    border = by_bin.withColumn("before", before).where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    near = _with_plan(ranked, border.select("s", F.col("bin").alias("border"), "before")).where(F.col("bin") == F.col("border"))

    place = F.struct("rank", "doc_id", "m.draw")
    middle = F.col("before") + F.sum("m.size").over(Window.partitionBy("s").orderBy(place)) - F.col("m.size") / 2
    last = F.max(F.when(F.col("reached") <= F.col("rest"), F.col("place")))
    cuts = near.select("s", "rest", "border", place.alias("place"), middle.alias("reached")).groupBy("s").agg(F.first("border").alias("border"), last.alias("last"))
    return shares.join(cuts.withColumnRenamed("s", "cut_s"), F.col("s").eqNullSafe(F.col("cut_s")), "left").drop("cut_s")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows with what is known of their source; ``plan`` has a row for each source at most."""
    plan = plan.withColumnRenamed("s", "plan_s")
    return rows.join(F.broadcast(plan), F.col("s").eqNullSafe(F.col("plan_s"))).drop("plan_s")


def mix(docs: DataFrame, table: str, weights: dict | None = None, most: int = 3, preference: str | None = None, seed: int = 42) -> DataFrame:
    """How often the mix takes each document: rows of ``(doc, mix)``.

    ``doc`` holds a row's own columns, and ``mix`` its ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    (words, repeats counted). ``weights`` maps each source to its weight (:func:`cycle_weights` by default); there are as
    few sources as weights that someone sets, and of them the driver sees sizes only. ``preference`` names a positive
    column that raises a document's chances within its source.

    Draws depend on id and text, so reruns agree, and repeated rows are taken alike. Texts are measured once for a narrow
    table, which is written to ``table``, and once more where the decision is applied, so they are never moved.
    Texts without words are not taken; an empty table gives no rows.
    """
    spark = docs.sparkSession
    row = docs.select("doc_id", F.col("source").alias("s"), _measures(F.col("text"), preference, seed).alias("m"), F.struct("*").alias("doc"))
    row.drop("doc").write.parquet(table)
    return apply_plan(row, sampling_plan(spark.read.parquet(table), weights, most))


def apply_plan(row: DataFrame, plan: DataFrame) -> DataFrame:
    planned = _with_plan(row, plan).withColumn("rank", _rank(F.col("rate")))
    place = F.struct("rank", "doc_id", "m.draw")
    below = _bin(F.col("rank")) < F.col("border")
    extra = (F.col("rest") > 0) & (below | F.coalesce((_bin(F.col("rank")) == F.col("border")) & (place <= F.col("last")), F.lit(False)))
    copies = F.when(F.col("m.size") > 0, F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")).otherwise(0)
    size = F.col("m.size")
    counted = F.struct(size.alias("size"), "source_size", "target", copies.alias("copies"), (copies * size).alias("taken"))
    return planned.select("doc", counted.alias("mix"))


def taken_words(docs: DataFrame, table: str) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes of it."""
    mixed = mix(docs.select("doc_id", "text", "source"), table)
    return mixed.select("doc.doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def mixed_documents(docs: DataFrame, table: str) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken."""
    return mix(docs, table).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))).select("doc.*")
