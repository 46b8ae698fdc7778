"""Elections in which the tags or categories of an item vote for what goes with it.

A table of votes is bounded by vocabulary size times category count, while an item's votes for all choices are many times the
item. So the table goes to the items: each task holds it once as a matrix and adds up one item's rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsight.session import ship_package


def elected(voters: DataFrame, votes: DataFrame, k: int = 1) -> DataFrame:
    """(item_id, rank, choice, score): the ``k`` choices with the greatest sum of votes; equal sums put the lower one first.

    ``voters`` has rows of (item_id, voter int, weight double), and each of them counts, repeats too. If it has the column
    ``barred`` (array<int>), an item can't choose these. ``votes`` has one row of (voter, choice, v) for each voter and
    choice. An item has only choices that one of its voters has a row for.
    """
    ship_package(voters.sparkSession)
    table = votes.select(F.col("voter").cast("int"), F.col("choice").cast("int"), F.col("v").cast("double")).toArrow()
    known, row = np.unique(table["voter"].to_numpy(), return_inverse=True)
    choices, column = np.unique(table["choice"].to_numpy(), return_inverse=True)
    weights, given = np.zeros((len(known), len(choices))), np.zeros((len(known), len(choices)), bool)
    weights[row, column], given[row, column] = table["v"].to_numpy(), True
    shared = voters.sparkSession.sparkContext.broadcast((known, choices, weights, given))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, choices, weights, given = shared.value
        for items in batches:
            found = []
            for item, ids, counts, barred in zip(items.item_id, items.voters, items.weights, items.barred, strict=True):
                here = np.isin(ids, known)
                if not here.any():
                    continue
                at = np.searchsorted(known, ids[here])
                open_ = np.flatnonzero(given[at].any(0) & ~np.isin(choices, barred))
                sums = (weights[at] * counts[here, None]).sum(0)[open_]
                best = np.argsort(-sums, kind="stable")[:k] if k > 1 else [sums.argmax()] if len(sums) else []
                found += [(item, rank, choices[open_[i]], sums[i]) for rank, i in enumerate(best, 1)]
            yield pd.DataFrame(found, columns=["item_id", "rank", "choice", "score"])

    # in a fixed order, so that sums are the same each time
    barred = F.first("barred") if "barred" in voters.columns else F.array().cast("array<int>")
    entry = F.struct(F.col("voter").cast("int").alias("voter"), F.col("weight").cast("double").alias("weight"))
    items = voters.where(F.col("voter").isNotNull()).groupBy("item_id").agg(F.array_sort(F.collect_list(entry)).alias("e"), barred.alias("barred"))
    items = items.select("item_id", F.col("e.voter").alias("voters"), F.col("e.weight").alias("weights"), "barred")
    kind = voters.schema["item_id"].dataType.simpleString()
    return items.mapInPandas(choose, f"item_id {kind}, rank int, choice int, score double")
