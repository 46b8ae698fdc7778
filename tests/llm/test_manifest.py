"""The manifest's digests and proofs against a tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tagsight.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The top, and for each leaf the (before, after) of every run on its way."""
    ways, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    ways[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], ways


# Groups with one leaf, full and broken runs, exactly one stored subtree, and several levels of them.
SIZES = {None: 1, "": 2, "a": 3, "b": 10, "c": 81, "d": 82, "é": 700}


@pytest.fixture(scope="module")
def rows():
    return [(tree, i // 2 if tree == "b" else i, f"{tree}{i}") for tree, n in SIZES.items() for i in range(n)]


def _leaves(spark, rows):
    made = spark.createDataFrame(rows, "tree string, key long, value string").repartition(5)
    return made.select("tree", "key", F.sha2("value", 256).alias("digest"), F.struct("value").alias("row"))


def test_proofs_lead_to_one_root(spark, tmp_dir, rows):
    got = {r.row.value: r for r in manifest.proofs(_leaves(spark, rows), f"{tmp_dir}/manifest").collect()}
    assert len(got) == len(rows)
    groups = {}
    for tree, key, value in rows:
        groups.setdefault(tree, []).append((key, _hash(value), value))
    order = sorted(groups, key=lambda tree: (tree is not None, (tree or "").encode()))
    built = {tree: _tree([digest for _, digest, _ in sorted(groups[tree])]) for tree in order}
    root, above = _tree([built[tree][0] for tree in order])
    for tree, way in zip(order, above, strict=True):
        for (_, digest, value), below in zip(sorted(groups[tree]), built[tree][1], strict=True):
            proof = got[value]
            assert (proof.digest, proof.tops) == (digest, [built[tree][0], root])
            assert [tuple(s) for s in proof.siblings] == below + way


def test_changed_rows_lead_elsewhere(spark, tmp_dir, rows):
    proofs = manifest.proofs(_leaves(spark, rows), f"{tmp_dir}/manifest")
    found = F.when(F.col("row.value").like("d1%"), F.sha2(F.lit("other"), 256)).otherwise(F.col("digest"))
    checked = proofs.select("row.value", (manifest.folded(found, F.col("siblings")) == F.col("tops")[1]).alias("same")).collect()
    assert all(r.same != r.value.startswith("d1") for r in checked)


def test_row_digests_and_odd_tables(spark, tmp_dir):
    odd = spark.createDataFrame([(1, "é", None), (None, "", "x" * 200_000)], "a long, b string, c string")
    got = [r[0] for r in odd.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [_hash("1:12:é-"), _hash("-0:200000:" + "x" * 200_000)]
    assert manifest.proofs(_leaves(spark, []), f"{tmp_dir}/none").count() == 0
    same = manifest.proofs(_leaves(spark, [("a", 1, "v")] * 4), f"{tmp_dir}/same").collect()
    assert len(same) == 4 and len({str(r.siblings) for r in same}) > 1
