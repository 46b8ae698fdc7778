"""Written tables: plain parquet folders, and versioned tables for upserts.

A versioned table keeps every state in ``<root>/data/v=<n>`` and a commit log in ``<root>/_commits``
(version, batch_id). A reader takes the highest committed version. Committing a batch id that is
already in the log does nothing, so replaying a batch after a failure or restart is harmless.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_COMMIT_SCHEMA = StructType([StructField("version", LongType()), StructField("batch_id", LongType())])

# Folders that a split log's rows are dealt to. Take so many that a part of the whole state has some 100 MB.
N_PARTS = 32


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_numbered(df: DataFrame, order: list[str], path: str, name: str = "rank") -> DataFrame:
    """Write ``df`` below ``path`` with its rows numbered from 1 by ``order``, and return the table read back.

    No task sorts the whole table: each numbers its own range, and starts where the ranges before it end. ``order`` should
    tell rows apart, so that ranges are about equal.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = write_table(ranges, f"{path}/ranges")
    starts, total = [], 0
    for row in ranges.groupBy("_range").count().orderBy("_range").collect():
        starts.append((row["_range"], total))
        total += row["count"]
    before = F.broadcast(df.sparkSession.createDataFrame(starts, "_range int, _before long"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return write_table(ranges.join(before, "_range").select(*df.columns, place.alias(name)), f"{path}/numbered")


def write_buckets(df: DataFrame, path: str, key: str, n_buckets: int, order: str | None = None) -> DataFrame:
    """Write ``df`` at ``path`` in buckets of ``key``, one file each, and return the table as ``open_buckets`` does.

    Buckets are sorted by ``order``, by default the key. ``open_buckets`` needs to be given the same.
    """
    # the same hash as that of the buckets, so every task writes one bucket
    split = df.repartition(n_buckets, key)
    writer = split.write.bucketBy(n_buckets, key).sortBy(order or key).option("path", path).mode("overwrite")
    writer.saveAsTable(_bucket_name(path))
    return df.sparkSession.table(_bucket_name(path))


def open_buckets(spark: SparkSession, path: str, key: str, n_buckets: int, order: str | None = None) -> DataFrame:
    """The table that ``write_buckets`` wrote at ``path`` with the same key and number of buckets.

    Tables with equally many buckets join on their keys, and group by them, without moving rows. Only a catalog knows about
    buckets, so a session that doesn't know the table yet registers the folder; the files stay as they are.
    """
    name = _bucket_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (path '{path}') "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{order or key}`) INTO {n_buckets} BUCKETS"
        )
    return spark.table(name)


def _bucket_name(path: str) -> str:
    return f"buckets_{hashlib.md5(path.rstrip('/').encode()).hexdigest()}"


def read_if_written(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None if there is no such folder; any other error is raised."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return read_if_written(self.spark.read.schema(_COMMIT_SCHEMA), f"{self.root}/_commits")

    def head(self) -> tuple[int, set[int]]:
        commits = self._commits()
        if commits is None:
            return 0, set()
        rows = commits.agg(F.max("version"), F.collect_set("batch_id")).first()
        return int(rows[0] or 0), set(rows[1] or [])

    def current(self) -> DataFrame | None:
        version, _ = self.head()
        if version == 0:
            return None
        return self.spark.read.parquet(f"{self.root}/data/v={version}")

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as the next version unless ``batch_id`` was committed before."""
        version, done = self.head()
        if batch_id in done:
            return False
        df.write.mode("overwrite").parquet(f"{self.root}/data/v={version + 1}")
        self.spark.createDataFrame([(version + 1, int(batch_id))], _COMMIT_SCHEMA).write.mode("append").parquet(
            f"{self.root}/_commits"
        )
        return True


def latest_by_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns (rows equal in them are copies)."""
    cols = [c for c in df.columns if c not in key]
    best = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_v"))
    return best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def upsert(
    table: VersionedTable, updates: DataFrame, key: list[str], order: list[str], batch_id: int | None = None
) -> DataFrame:
    """Merge ``updates`` into the table keeping the latest row per key; returns the current state.

    A batch id that was applied before changes nothing. Without one, the updates count as a new batch.
    """
    if batch_id is None:
        batch_id = max(table.head()[1], default=-1) + 1
    current = table.current()
    merged = updates if current is None else current.unionByName(updates.select(*current.columns))
    table.commit(latest_by_key(merged, key, order), batch_id)
    return table.current()


class BatchLog:
    """Append-only table with one folder per micro-batch, ``<root>/batch_id=<n>``.

    A batch writes only its own rows, and writing a batch again (a replay after a failure or restart)
    overwrites that batch's folder, so the log stays exact. Readers take all batches, or those up to a
    given id, which is how a replayed batch sees the same state as its first attempt.

    With ``merge`` (a function that collapses log rows without changing what readers derive from them,
    such as keeping the latest row per key), ``compact(upto)`` writes the merged rows of every batch up
    to ``upto`` as a snapshot under ``<root>_snapshots/upto=<n>``; readers then take the newest snapshot
    at or below their batch id that is listed as finished, plus the batch folders after it, so reading cost stops growing with the
    stream's history. Nothing is deleted; older folders are skipped by partition pruning.

    With ``split_by`` the rows lie in ``n_parts`` folders by a hash of those columns. ``parts_of`` names the parts that
    given keys fall into, and ``read`` then opens only these, so looking up a few keys doesn't read the whole log.
    A log keeps the number of parts that it was begun with.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, merge=None, split_by: Sequence[str] = (), n_parts: int = N_PARTS
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshots = f"{self.root}_snapshots"
        self.schema = f"{schema}, batch_id bigint"
        self.merge = merge
        self.split_by = tuple(split_by)
        self.n_parts = n_parts

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.split_by), F.lit(self.n_parts)).cast("int")

    def parts_of(self, keys: DataFrame) -> list[int]:
        """The parts that hold the rows of ``keys``, a table with the columns of ``split_by``; at most ``n_parts`` numbers."""
        return sorted(row[0] for row in keys.select(self._part()).distinct().collect())

    def _save(self, df: DataFrame, path: str) -> None:
        if not self.split_by:
            df.write.mode("overwrite").parquet(path)
            return
        # rebalancing gives a part one file, and more only where it is large
        split = df.withColumn("_part", self._part()).hint("rebalance", F.col("_part"))
        split.write.mode("overwrite").partitionBy("_part").parquet(path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._save(df, f"{self.root}/batch_id={int(batch_id)}")

    def _read_folder(self, root: str, schema: str, parts: Sequence[int] | None = None) -> DataFrame | None:
        schema = f"{schema}, _part int" if self.split_by else schema
        rows = read_if_written(self.spark.read.schema(schema).option("basePath", root), root)
        if rows is None or not self.split_by:
            return rows
        return (rows if parts is None else rows.where(F.col("_part").isin(list(parts)))).drop("_part")

    def _snapshot(self, upto: int | None, parts: Sequence[int] | None) -> tuple[int, DataFrame | None]:
        snaps = self._read_folder(self.snapshots, f"{self.schema}, upto bigint", parts)
        if snaps is None:
            return -1, None
        marks = read_if_written(self.spark.read.schema("upto bigint"), f"{self.snapshots}_finished")
        if marks is None:
            return -1, None
        if upto is not None:
            marks = marks.where(F.col("upto") <= int(upto))
        newest = marks.agg(F.max("upto")).first()[0]
        if newest is None:
            return -1, None
        return int(newest), snaps.where(F.col("upto") == int(newest)).drop("upto")

    def read(self, upto: int | None = None, parts: Sequence[int] | None = None) -> DataFrame:
        """Rows of every batch with id <= ``upto`` (all batches when None), of all parts or only those given."""
        since, snapshot = self._snapshot(upto, parts)
        batches = self._read_folder(self.root, self.schema, parts)
        if batches is None:
            batches = self.spark.createDataFrame([], self.schema)
        batches = batches.where(F.col("batch_id") > since)
        if upto is not None:
            batches = batches.where(F.col("batch_id") <= int(upto))
        return batches if snapshot is None else snapshot.unionByName(batches)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self._read_folder(self.root, self.schema).where(F.col("batch_id") == int(batch_id))

    def compact(self, upto: int) -> None:
        """Write the merged rows of batches up to ``upto`` as a snapshot (idempotent)."""
        if self.merge is None:
            return
        merged = self.merge(self.read(upto))
        self._save(merged, f"{self.snapshots}/upto={int(upto)}")
        finished = self.spark.createDataFrame([(int(upto),)], "upto bigint")
        finished.write.mode("append").parquet(f"{self.snapshots}_finished")
