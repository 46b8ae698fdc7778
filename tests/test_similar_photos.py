"""Photos alike to the classifier, against all pairs."""

from datetime import datetime

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tagsight.operators.vector_index import nearest_vectors
from tagsight.plans.similarity import SIMILAR_PHOTOS, similar_photos

SCORES = "item_id string, model string, scored_at timestamp, probabilities array<float>"


def _share_found(got, vectors, k=10):
    """The share of rows that are there and as near as the true k-th neighbour; wrong similarities fail."""
    rows = np.array([vectors[i] for i in vectors], "float64")
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    units = np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths > 0)
    near, place = units @ units.T, {i: n for n, i in enumerate(vectors)}
    np.fill_diagonal(near, -np.inf)
    count = min(k, len(vectors) - 1)
    border = np.sort(near, axis=1)[:, -count]
    assert len({(r[0], r[2]) for r in got}) == len(got)
    assert all(abs(near[place[r[0]], place[r[2]]] - r[3]) < 1e-6 for r in got)
    return sum(r[3] >= border[place[r[0]]] - 1e-6 for r in got) / (count * len(vectors))


def test_small_tables_match_all_pairs(spark, sf01):
    got = sorted(tuple(r) for r in similar_photos(spark, sf01).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW class_scores AS SELECT * FROM '{sf01}/class_scores.parquet'")
    want = sorted(con.execute(SIMILAR_PHOTOS).fetchall())
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want], atol=1e-6)


def test_photos_with_identical_scores_are_one_group(spark):
    when = datetime(2026, 1, 1)
    sharp = lambda i: [1.0 if c == i else 0.0 for c in range(1008)]
    rows = [(f"p{i}", "m", when, sharp(i // 3)) for i in range(9)]
    rows += [("none", "m", when, [0.0] * 1008), ("bad", "m", when, [1.0])]
    got = similar_photos(spark, {"class_scores": spark.createDataFrame(rows, SCORES)}).collect()
    assert {r.item_id for r in got} == {"p0", "p3", "p6", "none"}
    assert all(r.similarity == 0 and r.neighbour_id != r.item_id for r in got) and len(got) == 12
    assert similar_photos(spark, {"class_scores": spark.createDataFrame([], SCORES)}).count() == 0


@pytest.fixture(scope="module")
def clustered():
    """Groups of like vectors, one of them a third of all, and some vectors that no centre can tell apart."""
    rng = np.random.default_rng(3)
    centres = rng.dirichlet(np.full(64, 0.2), 60)
    of = np.where(rng.random(3000) < 1 / 3, 0, rng.integers(0, 60, 3000))
    rows = centres[of] + rng.dirichlet(np.full(64, 0.3), 3000) * rng.uniform(0.1, 0.6, (3000, 1))
    rows[:150] = rows[0] * np.linspace(1, 2, 150)[:, None]
    return {f"v{i}": row.tolist() for i, row in enumerate(rows.astype("float32"))}


@pytest.mark.parametrize("list_size", [100, 700])
def test_split_lists_find_nine_tenths(spark, tmp_dir, clustered, list_size):
    vectors = spark.createDataFrame(list(clustered.items()), "id string, vector array<float>")
    got = [tuple(r) for r in nearest_vectors(vectors, f"{tmp_dir}/index", list_size=list_size).collect()]
    assert _share_found(got, clustered) >= 0.9
    visits = spark.read.parquet(f"{tmp_dir}/index/visits0")
    assert visits.where("home").count() == len(clustered) and visits.groupBy("id").count().agg(F.max("count")).first()[0] <= 12


def test_split_lists_on_real_scores(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/class_scores.parquet")
    exact = {(r.item_id, r["rank"]): r.similarity for r in similar_photos(spark, {"class_scores": rows}).collect()}
    got = similar_photos(spark, {"class_scores": rows}, list_size=300).collect()
    right = [r for r in got if r.similarity >= exact[r.item_id, 10] - 1e-6]
    assert len(right) >= 0.9 * len(exact)


def test_vectors_find_their_lists_without_moving(spark):
    from tagsight.operators.vector_index import _descend

    axes = np.eye(3)
    visits = _descend(axes, [{"0": axes[:2]}, {"0.1": axes[1:]}])
    homes = visits[visits.home].set_index("row").list
    assert homes.to_dict() == {0: "0.0", 1: "0.1.0", 2: "0.0"}
    assert sorted(visits[visits.row == 2].list) == ["0.0", "0.1.0", "0.1.1"]
