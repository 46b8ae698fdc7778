"""In which periods each photo's bytes, tags and score held, so that any past result can be reproduced."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsight.functions.arrays import top_k_struct, valid_probabilities
from tagsight.functions.paths import PHOTO_PATTERN, PHOTO_PREFIX_LEN, TAGS_PATTERN, TAGS_PREFIX_LEN, base_name_matches, item_id_from_path
from tagsight.functions.text import split_lines
from tagsight.operators.scores import TOP_K
from tagsight.plans.duckdb_sql import TAG_TEXT
from tagsight.plans.tables import BatchLog
from tagsight.session import work_path
from tagsight.sources.tables import TableSet

_TOP = "array<struct<category_id: int, score: double>>"
_EVENT = f"item_id string, time timestamp, source string, sha256 string, tags array<string>, top {_TOP}, kind string"
_PERIOD = f"item_id string, valid_from timestamp, valid_to timestamp, sha256 string, tags array<string>, model string, top {_TOP}"
_STATE = ("sha256", "tags", "model", "top")


def item_events(tables: TableSet) -> DataFrame:
    """What each delivered row says about its item from its time on.

    ``source`` is a file's path or the classifier's version; of several rows with one time, the greatest counts. Bytes are
    hashed where they are read, and invalid scores say nothing.
    """
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    photos, files, scores = map(tables.table, ("photo_files", "tag_files", "class_scores"))
    photo = photos.where(base_name_matches("path", PHOTO_PATTERN)).select(
        item_id_from_path("path", PHOTO_PREFIX_LEN).alias("item_id"), F.col("modification_time").alias("time"), F.col("path").alias("source"),
        F.sha2("content", 256).alias("sha256"), none("array<string>", "tags"), none(_TOP, "top"), F.lit("photo").alias("kind"),
    )
    tagged = files.where(base_name_matches("path", TAGS_PATTERN)).select(
        item_id_from_path("path", TAGS_PREFIX_LEN).alias("item_id"), F.col("modification_time").alias("time"), F.col("path").alias("source"),
        none("string", "sha256"), split_lines("content").alias("tags"), none(_TOP, "top"), F.lit("tags").alias("kind"),
    )
    scored = scores.where(valid_probabilities("probabilities")).select(
        "item_id", F.col("scored_at").alias("time"), F.col("model").alias("source"),
        none("string", "sha256"), none("array<string>", "tags"), top_k_struct("probabilities", TOP_K).alias("top"), F.lit("score").alias("kind"),
    )
    return photo.unionByName(tagged).unionByName(scored)


def periods(events: DataFrame) -> DataFrame:
    """The longest periods in which nothing about an item changed: rows of item_id, valid_from, valid_to and the state."""
    newest = lambda kind, value: F.max(F.when(F.col("kind") == kind, F.struct("source", value)))
    moments = events.groupBy("item_id", "time").agg(
        newest("photo", "sha256").alias("photo"), newest("tags", "tags").alias("tagged"), newest("score", "top").alias("scored")
    )
    in_order = Window.partitionBy("item_id").orderBy("time")
    held = [F.last(name, ignorenulls=True).over(in_order).alias(name) for name in ("photo", "tagged", "scored")]
    known = moments.select("item_id", "time", *held)
    state = F.struct("photo.sha256", "tagged.tags", F.col("scored.source").alias("model"), "scored.top")
    known = known.select("item_id", F.col("time").alias("valid_from"), state.alias("state"))
    before = F.lag("state").over(Window.partitionBy("item_id").orderBy("valid_from"))
    changes = known.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))
    until = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("valid_from"))
    return changes.select("item_id", "valid_from", until.alias("valid_to"), *[f"state.{name}" for name in _STATE])


def _newest_periods(rows: DataFrame) -> DataFrame:
    """Of several batches that wrote an item's periods, those of the last."""
    last = F.max("batch_id").over(Window.partitionBy("item_id"))
    return rows.withColumn("last", last).where(F.col("batch_id") == F.col("last")).drop("last")


class PhotoHistory:
    """The history table below ``root``. It grows by deliveries, in whatever order and however late they arrive.

    What deliveries say is kept by parts of the item ids. A delivery opens only the parts of its own items, and writes these
    items' periods anew.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 50):
        self.spark = spark
        self.compact_every = compact_every
        columns = ["item_id", "time", "source", "sha256", "tags", "top", "kind"]
        self.events = BatchLog(spark, f"{root}/events", _EVENT, lambda rows: rows.dropDuplicates(columns), ("item_id",))
        self.periods = BatchLog(spark, f"{root}/periods", _PERIOD, _newest_periods, ("item_id",))

    def apply(self, delivery: str | Mapping[str, DataFrame], batch_id: int | None = None) -> None:
        """Take in a folder or mapping of tables. Applying the same ``batch_id`` again, as after a failure, changes nothing.

        Without a ``batch_id`` the delivery follows the last one that was taken in whole.
        """
        if batch_id is None:
            last = self.periods.read().agg(F.max("batch_id")).first()[0]
            batch_id = 0 if last is None else last + 1
        self.events.write(item_events(TableSet(self.spark, delivery)), batch_id)
        items = self.events.read_batch(batch_id).select("item_id").distinct()
        known = self.events.read(batch_id, self.events.parts_of(items))
        self.periods.write(periods(known.join(items, "item_id", "left_semi")), batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            self.events.compact(batch_id)
            self.periods.compact(batch_id)

    def table(self) -> DataFrame:
        """All periods of all items."""
        return _newest_periods(self.periods.read()).drop("batch_id")

    def at(self, moment: datetime) -> DataFrame:
        """The state of all items at ``moment``: (item_id, sha256, tags, model, top)."""
        open_ = F.col("valid_to").isNull() | (F.col("valid_to") > moment)
        return self.table().where((F.col("valid_from") <= moment) & open_).select("item_id", *_STATE)


def photo_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take a delivery into the history below ``out_dir`` and return all periods."""
    history = PhotoHistory(spark, out_dir or work_path(spark, "photo_history"))
    history.apply(data_dir)
    return history.table()


PHOTO_HISTORY = r"""
WITH name AS (
  SELECT regexp_extract(path, '[^/]*$') AS base, path, modification_time AS time, 'photo' AS kind, content FROM photo_files
  UNION ALL
  SELECT regexp_extract(path, '[^/]*$'), path, modification_time, 'tags', content FROM tag_files
),
files AS (
  SELECT substr(split_part(base, '.', 1), CASE kind WHEN 'photo' THEN 3 ELSE 5 END) AS item_id, time, kind, content
  FROM name WHERE regexp_matches(base, CASE kind WHEN 'photo' THEN '^im.*\.jpg$' ELSE '^tags.*\.txt$' END)
  QUALIFY row_number() OVER (PARTITION BY item_id, time, kind ORDER BY path DESC) = 1
),
runs AS (
  SELECT item_id, scored_at AS time, model, probabilities AS p FROM class_scores
  WHERE len(probabilities) = 1008 AND list_bool_and(list_transform(probabilities, lambda x: x IS NOT NULL AND NOT isnan(x)))
  QUALIFY row_number() OVER (PARTITION BY item_id, scored_at ORDER BY model DESC) = 1
),
ranked AS (
  SELECT item_id, time, model, category_id, score FROM (
    SELECT item_id, time, model, unnest(range(1008))::INTEGER AS category_id, unnest(p)::DOUBLE AS score FROM runs)
  QUALIFY row_number() OVER (PARTITION BY item_id, time ORDER BY score DESC, category_id DESC) <= 5
),
tops AS (
  SELECT item_id, time, model, list({'category_id': category_id, 'score': score} ORDER BY score DESC, category_id DESC) AS top
  FROM ranked GROUP BY ALL
),
pieces AS (
  SELECT item_id, time, string_split(replace(replace(replace(regexp_replace(hex(content), '(..)', '\1 ', 'g'),
         '0D 0A ', '|'), '0A ', '|'), '0D ', '|'), '|') AS a
  FROM files WHERE kind = 'tags'
),
tagged AS (
  SELECT item_id, time, list_transform(CASE WHEN a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END,
         lambda p: """ + TAG_TEXT.format("unhex(replace(p, ' ', ''))") + r""") AS tags
  FROM pieces
),
moments AS (SELECT item_id, time FROM files UNION SELECT item_id, time FROM runs),
held AS (
  SELECT item_id, time, last_value(sha256(f.content) IGNORE NULLS) OVER w AS sha256, last_value(t.tags IGNORE NULLS) OVER w AS tags,
         last_value(s.model IGNORE NULLS) OVER w AS model, last_value(s.top IGNORE NULLS) OVER w AS top
  FROM moments LEFT JOIN (SELECT * FROM files WHERE kind = 'photo') f USING (item_id, time)
  LEFT JOIN tagged t USING (item_id, time) LEFT JOIN tops s USING (item_id, time)
  WINDOW w AS (PARTITION BY item_id ORDER BY time ROWS UNBOUNDED PRECEDING)
),
changes AS (
  SELECT * FROM held
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY time) = 1
       OR {'a': sha256, 'b': tags, 'c': model, 'd': top}
          IS DISTINCT FROM lag({'a': sha256, 'b': tags, 'c': model, 'd': top}) OVER (PARTITION BY item_id ORDER BY time)
)
SELECT item_id, time AT TIME ZONE 'UTC' AS valid_from,
       lead(time) OVER (PARTITION BY item_id ORDER BY time) AT TIME ZONE 'UTC' AS valid_to, sha256, tags, model, top
FROM changes
"""
