"""Nearest vectors by cosine for every row of a table, through an index of inverted lists.

Vectors that point the same way stand in one list. A list that has grown too long is split around centres that are fitted to a
bounded sample of its own vectors, all long lists at once, until none is left; so lists keep their size however
many vectors there are. Every vector then visits the lists whose centres are nearest to it and is compared with their
members there. Up to ``LIST_SIZE`` vectors need no centres, and the result is exact.

Vectors that no centre can tell apart may leave a list long. It is searched in tiles, so nothing is lost and no task has to
hold more than a tile of members and one of visitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsight.session import ship_package

LIST_SIZE = 2_000
BRANCHES = 32
SAMPLE = 3_000  # vectors to which the centres of one list are fitted
VISITS = 12
ROUNDS = 8
VISITORS = 4  # a tile holds so many times more visitors than members
ROUTED = 1_000  # vectors that a task sends to their lists at a time

_VISIT = "list string, id string, home boolean, nearness double"


def _units(vectors):
    """A matrix of the vectors at length 1; vectors of zeros stay as they are."""
    import numpy as np

    rows = np.stack(vectors.to_list()).astype("float64")
    lengths = np.sqrt((rows * rows).sum(1, keepdims=True))
    return np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths > 0)


def fitted_centres(units, branches: int = BRANCHES):
    """Centres of the groups that unit vectors form, by k-means on angles."""
    import numpy as np

    different = np.unique(units, axis=0)
    centres = different[np.random.default_rng(7).permutation(len(different))[:branches]]
    for _ in range(ROUNDS):
        nearest, sums = (units @ centres.T).argmax(1), np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        lengths = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    return centres


def _fit(rows):
    import pandas as pd

    rows = rows.sort_values("id")
    centres = fitted_centres(_units(rows.vector)).astype("<f4")
    return pd.DataFrame({"list": rows.list.iloc[0], "centres": [centres.tobytes()]})


def _descend(units, levels):
    """(row, list, home, nearness): the lists that unit vectors visit once the lists in each of ``levels`` are split."""
    import numpy as np
    import pandas as pd

    visits = pd.DataFrame({"row": range(len(units)), "list": "0", "home": True, "nearness": 1.0})
    for centres in levels:
        split = visits.list.isin(list(centres))
        parts = [visits[~split]]
        for name, some in visits[split].groupby("list"):
            near = units[some.row] @ centres[name].T
            best = np.argsort(-near, axis=1, kind="stable")[:, :VISITS]
            count = best.shape[1]
            parts.append(pd.DataFrame({
                "row": np.repeat(some.row.to_numpy(), count),
                "list": name + "." + pd.Series(best.ravel().astype(str)),
                "home": np.repeat(some.home.to_numpy(), count) & (np.tile(np.arange(count), len(some)) == 0),
                "nearness": np.take_along_axis(near, best, 1).ravel(),
            }))
        visits = pd.concat([part for part in parts if len(part)]).sort_values(["row", "home", "nearness", "list"], ascending=[True, False, False, True])
        visits = visits.groupby("row").head(VISITS)
    return visits


def _router(levels):
    def route(batches):
        for rows in batches:
            for begin in range(0, len(rows), ROUTED):
                some = rows.iloc[begin : begin + ROUTED]
                visits = _descend(_units(some.vector), levels.value)
                yield visits.assign(id=some.id.to_numpy()[visits.row])[["list", "id", "home", "nearness"]]

    return route


def _part(parts):
    return F.pmod(F.xxhash64("id"), parts).cast("int")


def _times(parts):
    return F.explode(F.sequence(F.lit(0), (parts - 1).cast("int")))


def _visits(vectors: DataFrame, folder: str, list_size: int) -> DataFrame:
    """``(list, id, home, nearness)``: the lists that each vector visits, among them the one in which it stands.

    Centres are sent to all executors, one for some hundred vectors, so that vectors find their lists where they are read.
    """
    import numpy as np

    spark = vectors.sparkSession
    visits = vectors.select(F.lit("0").alias("list"), "id", F.lit(True).alias("home"), F.lit(1.0).alias("nearness"))
    levels, longest = [], None
    while True:
        sizes = visits.where("home").groupBy("list").agg(F.count("*").alias("members"))
        long = sizes.where(F.col("members") > list_size)
        most = long.agg(F.max("members")).first()[0]
        if most is None or most == longest:  # nothing left to split, or nothing that can be
            return visits
        longest, level = most, len(levels)
        inside = visits.where("home").join(long, "list")
        drawn = inside.where(F.pmod(F.xxhash64("id", "list"), F.col("members")) < SAMPLE).join(vectors, "id")
        centres = drawn.select("list", "id", "vector").groupBy("list").applyInPandas(_fit, "list string, centres binary")
        centres.write.parquet(f"{folder}/centres{level}")
        width = vectors.select(F.max(F.size("vector"))).first()[0]
        fitted = spark.read.parquet(f"{folder}/centres{level}").toLocalIterator()
        levels.append({row.list: np.frombuffer(row.centres, "<f4").reshape(-1, width) for row in fitted})
        routed = vectors.select("id", "vector").mapInPandas(_router(spark.sparkContext.broadcast(levels)), _VISIT)
        routed.write.parquet(f"{folder}/visits{level}")
        visits = spark.read.parquet(f"{folder}/visits{level}")


def _searcher(k: int):
    def search(visitors, members):
        import numpy as np
        import pandas as pd

        found = {"id": [], "neighbour": [], "similarity": []}
        if len(visitors) and len(members):
            ids, units = members.member.to_numpy(), _units(members["values"])
            place = pd.Series(range(len(ids)), ids)
            for begin in range(0, len(visitors), 256):
                some = visitors.iloc[begin : begin + 256]
                near = _units(some.vector) @ units.T
                own = place.reindex(some.id).to_numpy()
                here = np.flatnonzero(~np.isnan(own))
                near[here, own[here].astype(int)] = -np.inf
                best = np.argpartition(-near, min(k, near.shape[1]) - 1, axis=1)[:, :k]
                similar = np.take_along_axis(near, best, 1)
                row, column = np.nonzero(similar > -np.inf)
                found["id"].extend(some.id.to_numpy()[row])
                found["neighbour"].extend(ids[best[row, column]])
                found["similarity"].extend(np.clip(similar[row, column], -1, 1))
        return pd.DataFrame(found)

    return search


def nearest_vectors(vectors: DataFrame, folder: str, k: int = 10, list_size: int = LIST_SIZE) -> DataFrame:
    """``(id, rank, neighbour, similarity)``: for each of ``vectors`` the ``k`` others with the greatest cosine found.

    ``vectors`` has rows of ``(id string, vector array<float>)`` with different ids and equal lengths. A vector of zeros has the
    similarity 0 with every other. Ties go to the smaller id. The index's tables are written below ``folder``.
    """
    ship_package(vectors.sparkSession)
    vectors.select("id", "vector").write.parquet(f"{folder}/vectors")
    vectors = vectors.sparkSession.read.parquet(f"{folder}/vectors")
    visits = _visits(vectors, folder, list_size)
    sizes = visits.groupBy("list").agg(F.count_if("home").alias("members"), F.count("*").alias("visitors"))
    rows = visits.join(sizes, "list").join(vectors, "id")
    # a list has many more visitors than members, and its members are copied to every part of the visitors
    of_members, of_visitors = F.ceil(F.col("members") / list_size), F.ceil(F.col("visitors") / (VISITORS * list_size))
    visitors = rows.where(F.col("members") > 0).select("list", _part(of_visitors).alias("a"), _times(of_members).alias("b"), "id", "vector")
    standing = [F.col("list").alias("of"), _times(of_visitors).alias("c"), _part(of_members).alias("d")]
    members = rows.where("home").select(*standing, F.col("id").alias("member"), F.col("vector").alias("values"))
    found = visitors.groupBy("list", "a", "b").cogroup(members.groupBy("of", "c", "d")).applyInPandas(_searcher(k), "id string, neighbour string, similarity double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")))
    return ranked.where(F.col("rank") <= k).select("id", F.col("rank").cast("int").alias("rank"), "neighbour", "similarity")
