"""Jobs over time: association counts kept up to date, and how well early associations foretell later tags."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsight.functions.text import split_lines
from tagsight.operators import associations as assoc
from tagsight.plans.catalog import Catalog
from tagsight.plans.tables import latest_by_key
from tagsight.plans.upkeep import KeptCounts
from tagsight.session import work_path
from tagsight.sources.tables import TableSet

CUT = datetime(2026, 4, 1, tzinfo=timezone.utc)
_TIMES = {"photo_files": "modification_time", "tag_files": "modification_time", "class_scores": "scored_at"}


def rows_timed(tables: TableSet, keep: Callable[[Column], Column]) -> dict[str, DataFrame]:
    """The delivered tables with only the rows whose time passes ``keep``."""
    return {name: tables.table(name).where(keep(F.col(time))) for name, time in _TIMES.items()}


def association_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, cut: datetime = CUT) -> DataFrame:
    """What the rows timed from ``cut`` on change in the association counts of the rows before it."""
    out, tables = out_dir or work_path(spark, "association_refresh"), TableSet(spark, data_dir)
    counts = KeptCounts(spark, out)
    counts.apply(rows_timed(tables, lambda time: time < cut))
    return counts.apply(rows_timed(tables, lambda time: time >= cut))


def _categorised(cat: Catalog) -> DataFrame:
    """(item_id, tag_ids, category_id): each scored item once, with its best category or null if that isn't confident."""
    best = F.col("top")[0]
    confident = F.when(best["score"] > assoc.CATEGORY_TO_TAGS_MIN_SCORE, best["category_id"])
    items = cat.scored.dropDuplicates(["item_id"])
    return items.select("item_id", F.array_distinct("tag_ids").alias("tag_ids"), confident.alias("category_id"))


def association_backtest(spark: SparkSession, data_dir: str, cut: datetime = CUT, k: int = 5) -> DataFrame:
    """How many of the ``k`` tags most usual for a category before ``cut`` later items of that category have.

    The baseline guesses the tags most usual over all earlier items. Learning sees only rows timed before ``cut``.
    """
    past, now = Catalog(spark, rows_timed(TableSet(spark, data_dir), lambda time: time < cut)), Catalog(spark, data_dir)
    learned = _categorised(past)
    used = learned.select("category_id", F.explode("tag_ids").alias("tag_id")).groupBy("category_id", "tag_id").agg(F.count("*").alias("n"))
    used = used.join(F.broadcast(past.vocabulary.select("tag_id", "tag")), "tag_id")
    place = F.row_number().over(Window.partitionBy("category_id").orderBy(F.desc("n"), "tag"))
    ranked = used.where(F.col("category_id").isNotNull()).withColumn("place", place).where(F.col("place") <= k)
    guesses = ranked.groupBy("category_id").agg(F.collect_list("tag").alias("guess"))
    usual = used.groupBy("tag").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "tag").limit(k).agg(F.collect_list("tag")).scalar()

    later = _categorised(now).where(F.col("category_id").isNotNull()).join(past.scored.select("item_id"), "item_id", "left_anti")
    files = latest_by_key(now.tag_file_versions, ["item_id"], ["modification_time", "path"])
    lines = files.select("item_id", split_lines("content").alias("lines"))
    tested = later.join(lines, "item_id").join(F.broadcast(guesses), "category_id", "left")
    hits = lambda tags: F.coalesce(F.size(F.array_intersect("lines", tags)), F.lit(0))
    guessed = F.coalesce("guess", F.array().cast("array<string>"))
    report = tested.groupBy("category_id").agg(
        F.count("*").alias("n_later"), F.avg(hits(guessed)).alias("mean_hits"), F.avg(hits(usual)).alias("mean_baseline_hits")
    )
    n_past = learned.groupBy("category_id").agg(F.count("*").alias("n_past"))
    joined = report.join(n_past, "category_id", "left").fillna(0, ["n_past"])
    return joined.select("category_id", "n_past", "n_later", "mean_hits", "mean_baseline_hits")
