"""Tag co-occurrence graph: pair counts, connected components, PageRank, label propagation.

Nodes are vocabulary tags, so the graph has at most ``vocabulary size`` nodes and its square of
edges, whatever the data volume. Iterations run as DataFrame joins and aggregations; lineage is
cut with ``checkpoint()`` in the shared checkpoint folder.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsight.operators.votes import elected
from tagsight.session import checkpoint_dir


def tag_cooccurrence(encoded: DataFrame, min_items: int = 2) -> DataFrame:
    """(tag_a, tag_b, n_items): items holding both tags, for pairs seen together in >= ``min_items`` items.

    Each item contributes the pairs of its distinct vocabulary tags (bounded by the vocabulary size),
    and the counts are combined map-side before the shuffle.
    """
    sets = encoded.select(F.array_sort(F.array_distinct("tag_ids")).alias("s")).where(F.size("s") > 1)
    a = sets.select(F.explode("s").alias("tag_a"), "s")
    pairs = a.select("tag_a", F.explode(F.filter("s", lambda x: x > F.col("tag_a"))).alias("tag_b"))
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_items"))
    return counts.where(F.col("n_items") >= min_items)


def _both_directions(edges: DataFrame, weight: str | None = None) -> DataFrame:
    w = [F.col(weight).alias("w")] if weight else []
    fwd = edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), *w)
    back = edges.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), *w)
    return fwd.unionByName(back)


def _are_stars(links: DataFrame) -> bool:
    """Whether each node of ``links`` (u, v) is either a centre ``v`` or linked to one centre only."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("up")))
    roles = ends.groupBy("node").agg(F.sum("up").alias("centres"), F.min("up").alias("only_up"))
    return roles.where((F.col("centres") > 1) | ((F.col("centres") > 0) & (F.col("only_up") == 0))).isEmpty()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node of undirected ``edges`` (src, dst) can reach.

    Every round links each node's larger neighbours, and then its smaller ones, to the smallest node next to it. Paths
    shrink by a constant factor, so long chains take a number of rounds that grows with the logarithm of their length.
    The loop ends when every component is a star around its smallest node. Self-loops and repeated edges don't matter.
    """
    checkpoint_dir(edges.sparkSession)
    high, low = F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    links = edges.where(F.col("src") != F.col("dst")).select(high, low).distinct().checkpoint()
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        upper = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = upper.groupBy("u").agg(F.min("v").alias("m"))
        moved = upper.join(lowest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = moved.unionByName(lowest.withColumnRenamed("m", "v")).distinct().checkpoint()
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """(tag_id, component, size): component = smallest tag id reachable; nodes with an edge only."""
    labels = smallest_reachable(edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("tag_id"), F.col("label").alias("component"), "size"
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7, max_iterations: int = 300, check_every: int = 10) -> DataFrame:
    """(tag_id, rank): weighted PageRank of an undirected graph given as (tag_a, tag_b, n_items).

    r = (1 - d) / V + d * sum_u r_u * w(u, v) / W(u); ranks sum to 1. Every node has a neighbour, so a
    round is one join of the ranks with the transition weights and one aggregation by target. Every
    ``check_every`` rounds the ranks are checkpointed and compared with the previous checkpoint; the
    loop stops when the largest relative change per round is below ``tol`` (distance to the fixed
    point is then below tol * d / (1 - d)).
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    adj = _both_directions(edges, "n_items")
    out_w = adj.groupBy("src").agg(F.sum("w").alias("w_total"))
    trans = adj.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_total")).alias("p")).checkpoint(eager=True)
    nodes = out_w.select(F.col("src").alias("node"))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "tag_id int, rank double")
    ranks = nodes.select("node", F.lit(1.0 / n).alias("r")).checkpoint(eager=True)
    base = (1.0 - damping) / n
    done = 0
    while done < max_iterations:
        previous = ranks
        for _ in range(check_every):
            contrib = trans.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("r") * F.col("p")).alias("s")
            )
            ranks = contrib.select("node", (F.lit(base) + F.lit(damping) * F.col("s")).alias("r"))
        done += check_every
        ranks = ranks.checkpoint(eager=True)
        # change per round, from the change over the last check_every rounds (a geometric series)
        change = ranks.join(previous.withColumnRenamed("r", "_old"), "node").select(
            F.max(F.abs(F.col("r") - F.col("_old")) / F.col("r"))
        ).first()[0]
        if change * (1 - damping) / (1 - damping**check_every) < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {done} rounds")
    total = ranks.agg(F.sum("r")).first()[0]
    return ranks.select(F.col("node").alias("tag_id"), (F.col("r") / total).alias("rank"))


def propagate_categories(
    item_tags: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Spread categories from labelled items to unlabelled ones through shared tags, to a fixed point.

    ``item_tags`` is (item_id, tag_id); ``seeds`` is (item_id, category_id). Each round, every tag
    holds the category counts of its labelled items (combined per tag, so a tag on a third of all
    items is one row per category); an unlabelled item takes the category with the largest summed
    share over its tags (ties to the lower id). Stops when a round labels no new item.
    Returns (item_id, category_id, round), round 0 for seeds.
    """
    checkpoint_dir(item_tags.sparkSession)
    links = item_tags.distinct().checkpoint(eager=True)
    labels = seeds.select("item_id", "category_id", F.lit(0).alias("round")).checkpoint(eager=True)
    for r in count(1):
        tag_votes = links.join(labels, "item_id").groupBy("tag_id", "category_id").agg(F.count(F.lit(1)).alias("c"))
        tag_votes = tag_votes.withColumn("share", F.col("c") / F.sum("c").over(Window.partitionBy("tag_id")))
        open_items = links.join(labels.select("item_id"), "item_id", "left_anti")
        votes = tag_votes.select(F.col("tag_id").alias("voter"), F.col("category_id").alias("choice"), F.col("share").alias("v"))
        best = elected(open_items.select("item_id", F.col("tag_id").alias("voter"), F.lit(1.0).alias("weight")), votes)
        new = best.select("item_id", F.col("choice").alias("category_id"), F.lit(r).alias("round"))
        new = new.checkpoint(eager=True)
        if new.limit(1).count() == 0:
            break
        labels = labels.unionByName(new).checkpoint(eager=True)
    return labels
