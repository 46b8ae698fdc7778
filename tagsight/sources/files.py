"""File listings: one row per delivered file version with its bytes.

A listing has the columns ``path, modification_time, length, content`` - the layout of Spark's
``binaryFile`` reader (with ``modificationTime`` renamed). The same path can be delivered several
times; the latest ``modification_time`` wins and rows equal in (path, modification_time) are copies.

File bytes are wide, so they are never sorted to find the latest version, and hardly ever shuffled. The wanted rows are
chosen from narrow columns, among them each row's address in its data file; a second scan then takes the bytes of just
these rows (:func:`with_addresses`, :func:`with_content`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.functions.paths import (
    PHOTO_PATTERN,
    TAGS_PATTERN,
    base_name_matches,
    item_id_from_path,
)
from tagsight.functions.text import from_latin1
from tagsight.session import work_path

# Up to so many addresses (some 200 MB) are sent to all executors, so that file bytes stay where they are read.
BROADCAST_ROWS = 1_000_000


def read_file_listing(spark: SparkSession, glob: str, recursive: bool = False) -> DataFrame:
    """Read the files selected by ``glob`` whole, one row per file.

    Spark's ``binaryFile`` reader does not list zero-length files; an empty tag file read this way
    behaves like a missing one (tables already in the listing layout keep such rows).
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(glob).withColumnRenamed("modificationTime", "modification_time")


def latest_versions(
    listing: DataFrame,
    pattern: str | None = None,
    columns: Sequence[str] = ("modification_time", "length", "content"),
    prefix_len: int | None = None,
) -> DataFrame:
    """Keep the latest row of every path (copies collapse), optionally only base names matching ``pattern``.

    With ``prefix_len`` the result also carries ``item_id`` and is hash-partitioned on it, so later
    groupings and joins on the item id need no further shuffle. The pattern filter is applied before
    the shuffle; only ``columns`` travel through it.
    """
    df = listing
    if pattern is not None:
        df = df.where(base_name_matches("path", pattern))
    cols = list(dict.fromkeys(["modification_time", *columns]))
    keys = ["path"]
    if prefix_len is not None:
        # explicit non-null filter: every branch reading these versions carries the same filter, so
        # Spark can reuse one shuffle of the files for all of them
        item_id = item_id_from_path("path", prefix_len)
        df = df.withColumn("item_id", item_id).where(F.col("item_id").isNotNull()).repartition("item_id")
        keys = ["item_id", "path"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "modification_time").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def _has_row_index(listing: DataFrame) -> bool:
    try:
        return "row_index" in listing.select("_metadata").schema["_metadata"].dataType.names
    except AnalysisException:
        return False


def with_addresses(listing: DataFrame) -> DataFrame:
    """Adds ``address``: where a row stands, which tells even copies apart.

    Parquet tables know each row's file and number. Rows of other sources go by path and time, which copies share.
    """
    columns = ("_metadata.file_path", "_metadata.row_index") if _has_row_index(listing) else ("path", "modification_time")
    return listing.withColumn("address", F.struct(*columns))


def with_content(versions: DataFrame, listing: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Adds the bytes of chosen file ``versions``, which carry the ``address`` of their row in ``listing``.

    The chosen rows are written to the work folder and counted. Up to ``most`` are broadcast, and the bytes aren't shuffled at
    all; more are joined by hash, so that bytes are shuffled once and never sorted.
    """
    spark = versions.sparkSession
    folder = work_path(spark, "chosen-files")
    versions.write.parquet(folder)
    chosen = spark.read.parquet(folder)
    chosen = F.broadcast(chosen) if chosen.count() <= most else chosen.hint("shuffle_hash")
    stored = with_addresses(listing).select("address", "content")
    found = stored.join(chosen, "address").select(*versions.columns, "content")
    return (found if _has_row_index(listing) else found.dropDuplicates(["address"])).drop("address")


def scan_files(listing: DataFrame, pattern: str) -> DataFrame:
    """Latest version of every file whose base name matches ``pattern``: (path, content)."""
    return with_content(latest_versions(with_addresses(listing), pattern, ("address",)), listing).select("path", "content")


def scan_images(listing: DataFrame, pattern: str = PHOTO_PATTERN) -> DataFrame:
    """Photo files selected by a base-name pattern, one row per path with its bytes."""
    return scan_files(listing, pattern)


def scan_tag_files(listing: DataFrame, pattern: str = TAGS_PATTERN) -> DataFrame:
    """Tag files selected by a base-name pattern, one row per path with its text.

    The text holds the content bytes unchanged: no UTF-8 validation, line ends and byte-order marks kept.
    """
    files = scan_files(listing, pattern)
    return files.select("path", from_latin1(F.decode("content", "ISO-8859-1")).alias("text"))
