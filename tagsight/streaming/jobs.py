"""Streaming jobs over arriving photo files, tag files and classifier output.

Every job reads streaming DataFrames the caller opens (any file or message source with the listing
or score layout) and processes each micro-batch with ``foreachBatch``. Results and state live in
append-only batch logs (``tagsight.plans.tables.BatchLog``): a micro-batch writes only its own rows,
and it looks up earlier rows only in the parts of the state that its own keys fall into. A micro-batch replayed after a
failure or restart overwrites its own folder and reads state as of its own batch id, and the
stream's checkpoint records progress, so a restart neither repeats nor loses rows. Current tables
are read by merging the log (latest row per key); late rows land in their own day, hour or item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsight.functions.arrays import argmax_struct, top_k_struct, valid_probabilities
from tagsight.functions.paths import (
    PHOTO_PATTERN,
    PHOTO_PREFIX_LEN,
    TAGS_PATTERN,
    TAGS_PREFIX_LEN,
    base_name_matches,
    item_id_from_path,
)
from tagsight.functions.text import from_latin1, latin1_lines
from tagsight.functions.time import utc_day, utc_hour
from tagsight.operators import associations as assoc
from tagsight.operators.tags import encode_tags, explode_tags
from tagsight.plans.tables import BatchLog, latest_by_key

# Micro-batches between compactions of a job's logs.
COMPACT_EVERY = 50


def _latest_merge(key: list[str], order: list[str]):
    return lambda df: latest_by_key(df, key, [*order, "batch_id"])


def _maybe_compact(batch_id: int, every: int, *logs: BatchLog) -> None:
    if every and batch_id > 0 and batch_id % every == 0:
        for log in logs:
            log.compact(batch_id)


def run_available(stream: DataFrame, process, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop; progress goes to ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _tag_lines(files: DataFrame) -> DataFrame:
    rows = files.select("path", "modification_time", F.posexplode(latin1_lines("content")).alias("pos", "piece"))
    return rows.select("path", "modification_time", "pos", from_latin1("piece").alias("tag"))


# tag ingest -------------------------------------------------------------------------------------

_TAG_FILE = "item_id string, modification_time timestamp, content binary"


def tag_ingest(
    spark: SparkSession, tag_files: DataFrame, out_dir: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Keep each item's latest tag file; returns the long table (item_id, pos, tag) of current tags."""
    log = BatchLog(spark, f"{out_dir}/tag_file_log", _TAG_FILE, _latest_merge(["item_id"], ["modification_time"]))

    def process(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(base_name_matches("path", TAGS_PATTERN)).select(
            item_id_from_path("path", TAGS_PREFIX_LEN).alias("item_id"), "modification_time", "content"
        )
        log.write(files, batch_id)
        _maybe_compact(batch_id, compact_every, log)

    run_available(tag_files, process, checkpoint)
    current = latest_by_key(log.read().drop("batch_id"), ["item_id"], ["modification_time"])
    rows = current.select("item_id", F.posexplode(latin1_lines("content")).alias("pos", "piece"))
    return rows.select("item_id", F.col("pos").cast("int").alias("pos"), from_latin1("piece").alias("tag"))


# counts of new deliveries -----------------------------------------------------------------------

def _count_logs(out_dir: str, spark: SparkSession, keys: list[str], key_schema: str, groups: list[str], group_schema: str):
    seen = BatchLog(spark, f"{out_dir}/seen", key_schema, lambda df: df.dropDuplicates(keys), split_by=keys)
    deltas = BatchLog(
        spark,
        f"{out_dir}/deltas",
        f"{group_schema}, n bigint",
        lambda df: df.groupBy(*groups).agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id")),
    )
    return seen, deltas


def _count_new(
    spark: SparkSession, out_dir: str, keys: list[str], key_schema: str, groups: list[str], group_schema: str,
    batch_id: int, rows: DataFrame, compact_every: int = COMPACT_EVERY,
) -> None:
    """Log the counts per ``groups`` of deliveries not seen in earlier batches (by ``keys``)."""
    seen, deltas = _count_logs(out_dir, spark, keys, key_schema, groups, group_schema)
    earlier = seen.read(batch_id - 1, seen.parts_of(rows)).select(*keys)
    new = rows.join(earlier, keys, "left_anti")
    seen.write(new.select(*keys).distinct(), batch_id)
    deltas.write(new.groupBy(*groups).agg(F.count(F.lit(1)).alias("n")), batch_id)
    _maybe_compact(batch_id, compact_every, seen, deltas)


def _counts(spark: SparkSession, out_dir: str, groups: list[str], group_schema: str) -> DataFrame:
    _, deltas = _count_logs(out_dir, spark, [], "", groups, group_schema)
    return deltas.read().groupBy(*groups).agg(F.sum("n").alias("n"))


def daily_tag_counts(
    spark: SparkSession, tag_files: DataFrame, out_dir: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Tag occurrences per UTC day of delivery; every distinct delivery counts once, late ones too."""

    def process(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(base_name_matches("path", TAGS_PATTERN)).dropDuplicates(["path", "modification_time"])
        lines = _tag_lines(files).withColumn("day", utc_day("modification_time"))
        _count_new(spark, out_dir, ["path", "modification_time"], "path string, modification_time timestamp",
                   ["day", "tag"], "day date, tag string", batch_id, lines, compact_every)

    run_available(tag_files, process, checkpoint)
    return _counts(spark, out_dir, ["day", "tag"], "day date, tag string")


def hourly_category_counts(
    spark: SparkSession, class_scores: DataFrame, out_dir: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Distinct valid classifier rows per UTC hour, model and best category."""

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(valid_probabilities("probabilities")).dropDuplicates(["item_id", "model", "scored_at"])
        rows = valid.select(
            "item_id",
            "model",
            "scored_at",
            utc_hour("scored_at").alias("hour"),
            argmax_struct("probabilities")["category_id"].alias("top1"),
        )
        _count_new(spark, out_dir, ["item_id", "model", "scored_at"], "item_id string, model string, scored_at timestamp",
                   ["hour", "model", "top1"], "hour timestamp, model string, top1 int", batch_id, rows, compact_every)

    run_available(class_scores, process, checkpoint)
    return _counts(spark, out_dir, ["hour", "model", "top1"], "hour timestamp, model string, top1 int")


# scored items -----------------------------------------------------------------------------------

_EVENT = "kind string, item_id string, path string, modification_time timestamp, content binary, model string, top array<struct<category_id:int,score:double>>"


def item_events(photo_files: DataFrame | None, tag_files: DataFrame | None, class_scores: DataFrame | None, k: int = 5) -> DataFrame:
    """One stream of photo, tag-file and score events in a common layout (union of the given streams)."""
    parts = []
    null = {c.split(" ")[0]: c.split(" ", 1)[1] for c in _EVENT.split(", ")}

    def shape(df: DataFrame, **cols) -> DataFrame:
        return df.select(*[cols[n].alias(n) if n in cols else F.lit(None).cast(t).alias(n) for n, t in null.items()])

    if photo_files is not None:
        photos = photo_files.where(base_name_matches("path", PHOTO_PATTERN))
        parts.append(shape(photos, kind=F.lit("photo"), item_id=item_id_from_path("path", PHOTO_PREFIX_LEN),
                           path=F.col("path"), modification_time=F.col("modification_time")))
    if tag_files is not None:
        files = tag_files.where(base_name_matches("path", TAGS_PATTERN))
        parts.append(shape(files, kind=F.lit("tags"), item_id=item_id_from_path("path", TAGS_PREFIX_LEN),
                           path=F.col("path"), modification_time=F.col("modification_time"), content=F.col("content")))
    if class_scores is not None:
        valid = class_scores.where(valid_probabilities("probabilities"))
        parts.append(shape(valid, kind=F.lit("score"), item_id=F.col("item_id"), modification_time=F.col("scored_at"),
                           model=F.col("model"), top=top_k_struct("probabilities", k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_TOP = "array<struct<category_id:int,score:double>>"


class ItemState:
    """Logs of photo versions, encoded tag-file versions and valid scores, merged on read per item.

    All three are split by item, and a micro-batch reads only the parts that its items fall into.
    """

    def __init__(self, spark: SparkSession, out_dir: str, vocabulary: DataFrame, static_top: DataFrame | None = None):
        self.spark = spark
        self.photos = BatchLog(
            spark, f"{out_dir}/state_photos", "item_id string, path string, modification_time timestamp",
            _latest_merge(["path"], ["modification_time"]), ["item_id"],
        )
        self.tags = BatchLog(
            spark, f"{out_dir}/state_tags", "item_id string, path string, modification_time timestamp, tag_ids array<int>",
            _latest_merge(["path"], ["modification_time"]), ["item_id"],
        )
        self.scores = BatchLog(
            spark, f"{out_dir}/state_scores", f"item_id string, model string, scored_at timestamp, top {_TOP}",
            _latest_merge(["item_id"], ["scored_at", "model"]), ["item_id"],
        )
        self.vocabulary = vocabulary
        self.static_top = static_top

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Log a micro-batch of events; returns the ids of the items it touched."""
        photos = batch.where(F.col("kind") == "photo").select("item_id", "path", "modification_time")
        files = latest_by_key(
            batch.where(F.col("kind") == "tags").select("path", "item_id", "modification_time", "content"),
            ["path"],
            ["modification_time"],
        )
        encoded = encode_tags(explode_tags(files, keep_empty=True), self.vocabulary).join(
            files.select("path", "modification_time"), "path"
        )
        scores = batch.where(F.col("kind") == "score").select(
            "item_id", "model", F.col("modification_time").alias("scored_at"), "top"
        )
        self.photos.write(photos, batch_id)
        self.tags.write(encoded.select("item_id", "path", "modification_time", "tag_ids"), batch_id)
        self.scores.write(scores, batch_id)
        return batch.select("item_id").distinct()

    def scored(self, items: DataFrame, batch_id: int) -> DataFrame:
        """(item_id, tag_ids, top) of the scored items among ``items``, as of ``batch_id``."""

        parts = self.photos.parts_of(items)

        def current(log: BatchLog, key: list[str], order: list[str]) -> DataFrame:
            rows = log.read(batch_id, parts).drop("batch_id").join(items, "item_id", "left_semi")
            return latest_by_key(rows, key, order)

        photos = current(self.photos, ["path"], ["modification_time"])
        tags = current(self.tags, ["item_id"], ["modification_time", "path"])
        if self.static_top is not None:
            scores = self.static_top.join(items, "item_id", "left_semi")
        else:
            scores = current(self.scores, ["item_id"], ["scored_at", "model"])
        joined = photos.select("item_id").join(tags.where(F.size("tag_ids") > 0).select("item_id", "tag_ids"), "item_id")
        return joined.join(scores.select("item_id", "top"), "item_id")


def _latest_batch_rows(df: DataFrame) -> DataFrame:
    # the rows of each item's latest batch (tombstones included)
    last = df.groupBy("item_id").agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, ["item_id", "batch_id"])


def _log_items(out: BatchLog, touched: DataFrame, rows: DataFrame, batch_id: int) -> None:
    # every touched item gets its new rows, or one tombstone row (null payload) when it has none now
    payload = [c for c in rows.columns if c != "item_id"]
    tombstones = touched.join(rows.select("item_id"), "item_id", "left_anti").select(
        "item_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in payload]
    )
    out.write(rows.withColumn("_live", F.lit(True)).unionByName(tombstones.withColumn("_live", F.lit(False))), batch_id)


def _current_items(out: BatchLog) -> DataFrame:
    # the rows of each item's latest batch, without tombstones
    return _latest_batch_rows(out.read()).where(F.col("_live")).drop("batch_id", "_live")


def photo_scoring(
    spark: SparkSession, events: DataFrame, vocabulary: DataFrame, out_dir: str, checkpoint: str,
    static_top: DataFrame | None = None, compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Scored items (item_id, tag_ids, top) kept current as photo, tag and score events arrive."""
    state = ItemState(spark, out_dir, vocabulary, static_top)
    out = BatchLog(
        spark, f"{out_dir}/scored_items", f"item_id string, tag_ids array<int>, top {_TOP}, _live boolean", _latest_batch_rows
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = state.apply(batch, batch_id)
        _log_items(out, touched, state.scored(touched, batch_id), batch_id)
        _maybe_compact(batch_id, compact_every, state.photos, state.tags, state.scores, out)

    run_available(events, process, checkpoint)
    return _current_items(out)


def confident_pairs(
    spark: SparkSession, events: DataFrame, vocabulary: DataFrame, out_dir: str, checkpoint: str,
    min_score: float = 0.5, compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Confident tag/category pairs kept current; pairs of superseded tag files and scores are retracted."""
    state = ItemState(spark, out_dir, vocabulary)
    out = BatchLog(
        spark,
        f"{out_dir}/confident_pairs",
        "item_id string, tag_pos int, tag_id int, category_id int, score double, _live boolean",
        _latest_batch_rows,
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = state.apply(batch, batch_id)
        pairs = assoc.tag_category_pairs(state.scored(touched, batch_id), min_score)
        _log_items(out, touched, pairs, batch_id)
        _maybe_compact(batch_id, compact_every, state.photos, state.tags, state.scores, out)

    run_available(events, process, checkpoint)
    return _current_items(out)
