"""Tag lines, tag counts, the tag vocabulary and tag encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsight.functions.text import from_latin1, latin1_lines

# Number of most used tags kept as the vocabulary; also the width of the feature vectors.
VOCABULARY_SIZE = 1000


def explode_tags(tag_files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per tag line: (item_id, path, pos, tag) from latest tag-file versions (item_id, path, content).

    Lines split at CRLF, LF or CR, byte for byte, untrimmed. With ``keep_empty`` a file without lines
    keeps one row with null pos and tag, so later groupings still see the file.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    lines = tag_files.select("item_id", "path", explode(latin1_lines("content")).alias("pos", "piece"))
    return lines.select("item_id", "path", F.col("pos").cast("int").alias("pos"), from_latin1("piece").alias("tag"))


def tag_counts(tags: DataFrame) -> DataFrame:
    """Occurrences of every distinct tag (not files: a repeat in one file counts twice).

    Counting is combined map-side, so a tag on a third of all files costs one row per task.
    """
    return tags.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def tag_vocabulary(counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most used tags, ties by tag in byte order; tag_id is the zero-based rank.

    The top-``size`` selection runs per partition before a single merge (TakeOrderedAndProject), so
    the numbering window only ever sees ``size`` rows.
    """
    top = counts.orderBy(F.desc("n"), F.asc("tag")).limit(size)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("tag"))) - 1
    return top.select(rank.cast("int").alias("tag_id"), "tag", "n")


def encode_tags(tags: DataFrame, vocabulary: DataFrame, bounded: bool = True) -> DataFrame:
    """(item_id, path, tag_ids): vocabulary ids of each file's tags in line order.

    Unknown tags are dropped and repeats kept; a file with no known tag gives an empty list.
    ``tags`` comes from ``explode_tags(..., keep_empty=True)``. The vocabulary is bounded by its size
    parameter and is broadcast; the grouping reuses the item-id partitioning of the tag files. A vocabulary that isn't
    ``bounded``, as with many spellings of a tag, is broadcast only if Spark finds it small.
    """
    vocab = vocabulary.select("tag", "tag_id")
    vocab = F.broadcast(vocab) if bounded else vocab
    known = tags.join(vocab, "tag", "left")
    entry = F.when(F.col("tag_id").isNotNull(), F.struct("pos", "tag_id"))
    grouped = known.groupBy("item_id", "path").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return grouped.select("item_id", "path", F.transform("_e", lambda e: e["tag_id"]).alias("tag_ids"))


def tag_rank_frequency(vocabulary: DataFrame, counts: DataFrame) -> DataFrame:
    """(rank, tag, n, share): the vocabulary's rank/frequency series; share is over all occurrences."""
    total = counts.agg(F.sum("n")).scalar()
    return vocabulary.select(
        F.col("tag_id").alias("rank"), "tag", "n", (F.col("n") / total).cast("double").alias("share")
    )


def tags_per_file_stats(tags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(n_tags, n_files, avg_known): distribution of tag lines and known tags per tag file."""
    vocab = F.broadcast(vocabulary.select("tag", F.lit(1).alias("_known")))
    per_file = (
        tags.join(vocab, "tag", "left")
        .groupBy("item_id", "path")
        .agg(F.count("tag").alias("n_tags"), F.count("_known").alias("n_known"))
    )
    return per_file.groupBy(F.col("n_tags").cast("int").alias("n_tags")).agg(
        F.count(F.lit(1)).alias("n_files"), F.avg("n_known").cast("double").alias("avg_known")
    )
