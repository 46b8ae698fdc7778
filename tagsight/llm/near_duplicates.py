"""Near-duplicate detection with MinHash and sequential Bayesian verification.

Two documents are linked if at least 75 % of their distinct shingles of five words agree. Documents with equal sets are
one class. Classes that share one of 36 bands of their MinHash signatures are candidates; a pair at the 75 % border is
missed with a chance of 6 in 100,000. Buckets with the same members are searched once.

In a bucket, signatures are compared in batches. After each batch, the agreement so far gives a posterior for the pair's
similarity, and pairs that reach the border with less than ``MISS`` probability are dropped. The rest is verified on the
full sets. Classes that are linked already, directly or over others, need no comparison, so a large group of copies costs
little more than one comparison for each. Large buckets are searched in tiles of bounded size.

At first, every class goes to its largest bucket only. That links most near-duplicates, and of the other buckets just those
remain whose members aren't all in one group yet. There, signatures go ahead, and only members with a likely partner in
another group send their full sets, once for all buckets in which they meet. So full sets are moved little more than once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsight.operators.graph import smallest_reachable
from tagsight.session import ship_package

SHINGLE = 5
BANDS, ROWS = 36, 5
BATCH = 45
PERCENT = 75
MISS = 1e-6
TILE = 2048
SKETCHED_ROWS = 250
CACHED_WORDS = 100_000
# Up to so many ids of candidates (some 100 MB) are sent to all executors; more are joined with a shuffle.
BROADCAST_IDS = 2_000_000

_random = np.random.default_rng(20_240_229)
WORD_FACTORS = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
HASH_FACTORS = (_random.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
BAND_FACTORS = _random.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, known: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle. ``known`` keeps words' hashes.

    Words are what ASCII white space separates, with A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if len(known) > CACHED_WORDS:
        known.clear()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    count = max(1, len(hashes) - SHINGLE + 1)
    sums = np.full(count, min(len(hashes), SHINGLE), np.uint64)
    for i in range(min(len(hashes), SHINGLE)):
        sums += hashes[i : i + count] * WORD_FACTORS[i]
    return np.unique(_mixed(sums))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(len(HASH_FACTORS), 0xFFFFFFFF, np.uint32)
    folded = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(folded), 2048):
        np.minimum(least, (folded[i : i + 2048] * HASH_FACTORS[:, None]).min(1), out=least)
    return least


def sketch(text: Column, full: bool = False) -> Column:
    """Struct of ``n`` (set size), ``key`` (128 bits that identify the set) and ``bands``.

    With ``full``, ``signature`` and ``shingles`` come instead of the bands.
    """
    last = "signature binary, shingles binary" if full else "bands array<long>"
    columns = ["n", "key", "signature", "shingles"] if full else ["n", "key", "bands"]

    def row(found: np.ndarray) -> tuple:
        if not len(found):
            return (0, None, None, None)[: len(columns)]
        key, least = xxhash.xxh3_128_digest(found.tobytes()), signature(found)
        if full:
            return len(found), key, least.astype("<u2").tobytes(), found.tobytes()
        return len(found), key, _mixed((least.reshape(BANDS, ROWS) * BAND_FACTORS).sum(1)).view(np.int64)

    @F.pandas_udf(f"n long, key binary, {last}")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = {}
        for texts in batches:
            # sets are as large as their texts, so they leave in small batches
            for i in range(0, len(texts), SKETCHED_ROWS):
                yield pd.DataFrame([row(shingles(text, known)) for text in texts.iloc[i : i + SKETCHED_ROWS]], columns=columns)

    return apply(text)


@lru_cache
def least_agreement(compared: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """The fewest equal hashes among ``compared`` with which a pair may still reach the border.

    With an even prior, P(similarity >= t) after m of n equal hashes is that of at most m successes in n + 1 trials.
    """
    t, total = percent / 100, 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def links(keys: list, signatures: np.ndarray, sets: list[np.ndarray]) -> list[tuple]:
    """Verified links that connect all members of a bucket which links connect."""
    group, found = np.arange(len(keys)), []
    sizes = np.array([len(s) for s in sets])
    for i in range(len(keys)):
        others = np.flatnonzero(group != group[i])
        others = others[(others > i) & (100 * np.minimum(sizes[others], sizes[i]) >= PERCENT * np.maximum(sizes[others], sizes[i]))]
        equal = np.zeros(len(others), int)
        for begin in range(0, signatures.shape[1], BATCH):
            batch = slice(begin, begin + BATCH)
            equal += (signatures[others, batch] == signatures[i, batch]).sum(1)
            likely = equal >= least_agreement(min(begin + BATCH, signatures.shape[1]))
            others, equal = others[likely], equal[likely]
        if not len(others):
            continue
        values = np.concatenate([sets[j] for j in others])
        at = np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)
        firsts = np.cumsum([0, *sizes[others][:-1]])
        common = np.add.reduceat((sets[i][at] == values).astype(int), firsts)
        for j in others[100 * common >= PERCENT * (sizes[i] + sizes[others] - common)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((keys[i], keys[j]))
    return found


def hopeful(signatures: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The circle of each member of a bucket, or -1 if it has none.

    Members of different groups that may reach the border, by their signatures and set sizes, are in one circle.
    """
    circle, found = np.arange(len(group)), np.zeros(len(group), bool)
    for i in range(len(group)):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= PERCENT * np.maximum(sizes[others], sizes[i])]
        equal = np.zeros(len(others), int)
        for begin in range(0, signatures.shape[1], BATCH):
            batch = slice(begin, begin + BATCH)
            equal += (signatures[others, batch] == signatures[i, batch]).sum(1)
            likely = equal >= least_agreement(min(begin + BATCH, signatures.shape[1]))
            others, equal = others[likely], equal[likely]
        if len(others):
            together = np.append(others, i)
            circle[np.isin(circle, circle[together])] = circle[i]
            found[together] = True
    return np.where(found, circle, -1)


def _shared_bands(classes: DataFrame) -> DataFrame:
    """(band, mark) for the bands that several classes share; ``mark`` stands for a class's key in half the width."""
    # dealt by band once, for the count and for the join
    banded = classes.select("mark", F.explode("bands").alias("band")).repartition("band")
    return banded.join(banded.groupBy("band").count().where(F.col("count") > 1).select("band"), "band")


def _buckets(shared: DataFrame) -> DataFrame:
    """(band, mark, members), each set of members once."""
    sets = shared.groupBy("band").agg(
        F.count("*").alias("members"), F.bit_xor("mark").alias("a"), F.bit_xor(F.xxhash64("mark")).alias("b")
    )
    once = sets.groupBy("members", "a", "b").agg(F.min("band").alias("band"))
    return shared.join(once.select("band", "members"), "band")


def near_duplicates(docs: DataFrame, work: str) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each document.

    ``component_id`` is the smallest id that links reach, the own one included, and ``kept`` says whether it is the own.
    Texts that are null or have no words are linked with nothing. Rows that repeat an id and text are kept together.
    Without an id, a row is kept only if nothing with an id is linked with it. Sketches of all documents, classes of equal
    sets, and buckets and full sets of the candidates are written below ``work``.
    """
    sketches, groups = _grouped(docs.select("doc_id", "text"), work)
    lowest = groups.groupBy("label").agg(F.min("id").alias("component"))
    component = groups.join(lowest, "label").select("key", "component")
    own = F.coalesce("component", "doc_id").alias("component_id")
    joined = sketches.join(component, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), own)
    return joined.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _grouped(docs: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Each row's sketch, with the columns of ``docs`` but the text, and (key, id, label) for the classes in groups.

    A class is in a group if it has several rows or is linked with another class.
    """
    ship_package(docs.sparkSession)
    written = lambda rows, name: _written(rows, f"{work}/{name}")
    sketches = written(docs.withColumn("s", sketch(F.col("text"))).drop("text").select("*", "s.*").drop("s"), "sketches")
    sets = sketches.where(F.col("n") > 0)
    classes = sets.groupBy("key").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    classes = written(classes.withColumn("mark", F.xxhash64("key")), "classes")
    buckets = written(_buckets(written(_shared_bands(classes), "shared")), "buckets")

    wanted = classes.join(buckets.select("mark").distinct(), "mark", "left_semi").select("id").distinct()
    candidates = wanted.count()
    if candidates <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    full = texts.select(sketch(F.col("text"), full=True).alias("s")).select("s.key", "s.signature", "s.shingles")
    full = written(full.withColumn("mark", F.xxhash64("key")), "sets")
    if full.count() > candidates:  # ids that are null or repeat bring in further rows
        full = written(full.dropDuplicates(["key"]), "distinct-sets")

    label = _labels(buckets, full, written)
    ids = classes.where(F.col("copies") > 1).select("key", "id", F.col("key").alias("label"))
    grown = classes.join(label, "key").select("key", "id", "label")
    return sketches, ids.join(label, "key", "left_anti").unionByName(grown)


def _labels(buckets: DataFrame, full: DataFrame, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(key, label) for all classes with links; classes of one group share a label."""
    largest = buckets.groupBy("mark").agg(F.max(F.struct("members", "band")).alias("b")).select("mark", "b.*")
    first = written(smallest_reachable(_linked(largest, full)).withColumnRenamed("node", "key"), "first-labels")

    grouped = buckets.join(first.select(F.xxhash64("key").alias("mark"), F.xxhash64("label").alias("group")), "mark", "left")
    group = F.coalesce("group", "mark")
    grouped = grouped.select("band", "mark", "members", group.alias("group"))
    open_ = grouped.groupBy("band").agg(F.min("group").alias("a"), F.max("group").alias("b")).where(F.col("a") != F.col("b"))
    late = written(_hopeful(grouped.join(open_.select("band"), "band", "left_semi"), full), "late-buckets")
    links = written(_linked(F.broadcast(late) if late.count() <= BROADCAST_IDS else late, full), "late-links")

    of = first.select(F.col("key").alias("node"), "label")
    ends = links.join(of.toDF("src", "from"), "src", "left").join(of.toDF("dst", "to"), "dst", "left")
    between = ends.select(F.coalesce("from", "src").alias("src"), F.coalesce("to", "dst").alias("dst"))
    merged = written(smallest_reachable(between).toDF("label", "last"), "merged-labels")
    known = first.join(merged, "label", "left").select("key", F.coalesce("last", "label").alias("label"))
    late = merged.join(first.select(F.col("key").alias("label")), "label", "left_anti").select(F.col("label").alias("key"), F.col("last").alias("label"))
    return known.unionByName(late)


def _tiled(buckets: DataFrame) -> DataFrame:
    """``buckets`` with the column ``tile``. Members of a bucket are dealt to parts, and every two parts meet in one tile."""
    parts = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("mark", "band"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(parts - 2, F.lit(0))))
    tiled = buckets.select("*", own.alias("own"), parts.alias("parts"), other.alias("other"))
    other = F.when(F.col("other") >= F.col("own"), F.col("other") + 1).otherwise(F.col("other"))
    pair = F.when(F.col("parts") > 1, F.array_sort(F.array("own", other))).otherwise(F.array(F.lit(0), F.lit(0)))
    return tiled.select(*buckets.columns, pair.alias("tile"))


def _hopeful(buckets: DataFrame, full: DataFrame) -> DataFrame:
    """(band, mark, members): new buckets of those whose signatures leave hope for a link with another ``group``, each once."""
    signatures = full.select("mark", "signature", (F.length("shingles") / 8).cast("long").alias("n"))

    def sift(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("mark")
        circle = hopeful(np.stack([np.frombuffer(s, "<u2") for s in rows.signature]), rows.n.to_numpy(), rows.group.to_numpy())
        rows = rows.assign(circle=circle, band=_mixed(rows.mark.to_numpy().view(np.uint64)).view(np.int64))[circle >= 0]
        # the members alone name a circle, so that it is the same one in every bucket
        of = rows.groupby("circle").band
        return pd.DataFrame({"band": of.transform("sum"), "mark": rows.mark, "members": of.transform("size")})

    sifted = _tiled(buckets).join(signatures, "mark").groupBy("band", "tile").applyInPandas(sift, "band long, mark long, members long")
    return sifted.distinct()


def _linked(buckets: DataFrame, full: DataFrame) -> DataFrame:
    """(src, dst) from all buckets, some repeated."""
    members = _tiled(buckets).select("band", "mark", "tile").join(full, "mark")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key").drop_duplicates("key")
        signatures = np.stack([np.frombuffer(s, "<u2") for s in rows.signature])
        found = links(list(rows.key), signatures, [np.frombuffer(s, np.uint64) for s in rows.shingles])
        return pd.DataFrame(found, columns=["src", "dst"])

    return members.groupBy("band", "tile").applyInPandas(search, "src binary, dst binary")


def first_of_each_group(docs: DataFrame, work: str) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates: one with the smallest id, or without id if none has one.

    Rows are told apart by id and text, so ids may repeat or be null. Of rows that agree in both, any one stays. Texts that
    are null or have no words are in no group and all stay.
    """
    digest = F.md5(F.col("text").cast("binary"))
    sketches, groups = _grouped(docs.select("doc_id", "text", digest.alias("digest")), work)
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "digest").alias("row")
    rows = sketches.join(groups.select("key", "label"), "key").select("label", row)
    first = rows.groupBy("label").agg(F.min("row").alias("first"))
    texts = rows.groupBy("label", "row").count().join(first, "label").withColumn("stays", F.col("row") == F.col("first"))
    spare = texts.where(~F.col("stays") | (F.col("count") > 1)).select(F.col("row.doc_id").alias("spare_id"), F.col("row.digest").alias("spare_digest"), "stays")
    spare = _written(spare, f"{work}/spare")
    few = lambda rows, count: F.broadcast(rows) if count <= BROADCAST_IDS else rows

    same = F.col("doc_id").eqNullSafe(F.col("spare_id")) & (digest == F.col("spare_digest"))
    single = docs.join(few(spare, spare.count()), same, "left_anti")
    repeated = spare.where("stays")
    count = repeated.count()
    if not count:
        return single
    once = docs.join(few(repeated, count), same)
    return single.unionByName(once.dropDuplicates(["spare_id", "spare_digest"]).select(docs.columns))
