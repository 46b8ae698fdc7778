"""The classifier's two label files.

* synset-to-name: lines ``n<digits>`` TAB names, names holding spaces and commas.
* category-to-synset: text-format entries with ``  target_class: N`` and ``  target_class_string: "S"``.

Both files are fixed-size dimensions (about a thousand categories) and do not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ID_PREFIX = "  target_class: "
_SYNSET_PREFIX = "  target_class_string: "


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a label text file as (line_no, line), line numbers from 1."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split("value", r"\r?\n", -1)).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("long").alias("line_no"), "line")


def synset_names(lines: DataFrame) -> DataFrame:
    """(synset, name) from synset lines; a synset listed twice takes the name on its greatest line_no."""
    named = lines.where(F.col("line").rlike(r"(?s)^n[0-9]+\t.+")).select(
        "line_no",
        F.substring_index("line", "\t", 1).alias("synset"),
        F.expr("substr(line, instr(line, '\t') + 1)").alias("name"),
    )
    return named.groupBy("synset").agg(F.max_by("name", "line_no").alias("name"))


def class_synsets(lines: DataFrame) -> DataFrame:
    """(category_id, synset): each synset line maps the id set by the latest id line above it.

    Lines are read in line_no order; an id mapped twice keeps the mapping with the greatest line_no.
    The ordered scan runs over the fixed-size label file only.
    """
    line = F.col("line")
    parsed = lines.select(
        "line_no",
        F.when(line.startswith(_ID_PREFIX), F.trim(F.substring(line, len(_ID_PREFIX) + 1, 1 << 20)).try_cast("int"))
        .alias("set_id"),
        F.when(line.startswith(_SYNSET_PREFIX), F.substring(line, len(_SYNSET_PREFIX) + 1, 1 << 20)).alias("raw"),
    ).where(F.col("set_id").isNotNull() | F.col("raw").isNotNull())
    ordered = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = parsed.withColumn("category_id", F.last("set_id", ignorenulls=True).over(ordered))
    mapped = current.where(F.col("raw").isNotNull() & F.col("category_id").isNotNull()).select(
        "category_id", "line_no", F.expr("substr(raw, 2, length(raw) - 2)").alias("synset")
    )
    return mapped.groupBy("category_id").agg(F.max_by("synset", "line_no").alias("synset"))


def class_names(synsets: DataFrame, names: DataFrame) -> DataFrame:
    """(category_id, synset, name) for every mapped category; fails naming every synset without a name."""
    missing = synsets.join(names, "synset", "left_anti").agg(
        F.array_join(F.array_sort(F.collect_set("synset")), ", ").alias("missing")
    )
    message = F.concat(F.lit("mapped synsets without a name: "), missing.scalar())
    joined = synsets.join(names, "synset", "left")
    named = F.when(F.col("name").isNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return joined.where(named).select("category_id", "synset", "name")
