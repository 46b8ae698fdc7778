"""Expressions over the classifier's probability arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The classifier scores this many categories; the category id is the zero-based position.
N_CATEGORIES = 1008


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_probabilities(probabilities, width: int = N_CATEGORIES) -> Column:
    """True when the array is non-null, has ``width`` values and none is null or NaN."""
    p = _col(probabilities)
    return F.coalesce(
        p.isNotNull() & (F.size(p) == width) & F.forall(p, lambda x: x.isNotNull() & ~F.isnan(x)),
        F.lit(False),
    )


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform acts as a let-binding)."""
    return F.transform(F.array(value), body)[0]


def top_k_struct(probabilities, k: int = 5) -> Column:
    """The k best (category_id, score), best first; equal scores put the higher id first.

    Scores are widened to double once and not renormalised. The k-th largest value is found once; only
    the entries at or above it (k plus ties) are turned into structs and sorted. Runs per row, no shuffle.
    """
    p = _col(probabilities)

    def from_threshold(v: Column) -> Column:
        cand = F.filter(F.sequence(F.lit(0), F.size(p) - 1), lambda i: p[i] >= v)
        scored = F.transform(cand, lambda i: F.struct(p[i].cast("double").alias("score"), i.alias("category_id")))
        best = F.slice(F.sort_array(scored, asc=False), 1, k)
        return F.transform(best, lambda s: F.struct(s["category_id"].alias("category_id"), s["score"].alias("score")))

    position = F.greatest(F.least(F.lit(k), F.size(p)), F.lit(1))
    return _let(F.try_element_at(F.sort_array(p, asc=False), position), from_threshold)


def argmax_struct(probabilities) -> Column:
    """struct(score, category_id) of the highest value; ties go to the higher id. Two passes, no sort."""
    p = _col(probabilities)

    def at(m: Column) -> Column:
        idx = F.array_max(F.filter(F.sequence(F.lit(0), F.size(p) - 1), lambda i: p[i] == m))
        return F.struct(m.cast("double").alias("score"), idx.alias("category_id"))

    return _let(F.array_max(p), at)
