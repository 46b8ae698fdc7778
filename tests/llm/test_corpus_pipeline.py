"""The pipeline's stages and the whole chain on made-up documents."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

DOC = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    """Documents in two invented languages, each with its own syllables."""
    rng = np.random.default_rng(9)
    syllables = [["".join(rng.choice(list("abcdefghiklmnoprstuvz"), 3)) for _ in range(40)] for _ in range(3)]
    text = lambda own: " ".join("".join(rng.choice(own, 2)) for _ in range(60))
    made = [(i, text(syllables[i % 2]), f"l{i % 2}", "a" if i % 3 else "b") for i in range(300)]
    other = [(1000 + i, text(syllables[2]), None, "a") for i in range(20)]
    return [(i, t, lang, source, len(t)) for i, t, lang, source in made + other]


def test_language_stage_learns_without_ids(spark, rows):
    docs = spark.createDataFrame([(None, *row[1:]) for row in rows], DOC)
    got = [r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()]
    assert Counter(got) == {"l0": 150, "l1": 150}


def test_language_stage_keeps_documents_if_no_language_is_stated(spark, rows):
    docs = spark.createDataFrame([(*row[:2], None, *row[3:]) for row in rows], DOC)
    assert sorted(map(tuple, corpus_pipeline.identify_language(spark, docs, "").collect())) == sorted(map(tuple, docs.collect()))


def test_chain(spark, rows):
    copies = [(2000 + i, rows[4][1] + " end" * (i % 2), "l0", "b", 1) for i in range(5)]
    # the password is made up
    secret = [(3000, rows[8][1][::-1] + " password: hunter2hunter2 " + rows[10][1], "l0", "b", 1)]
    documents = spark.createDataFrame(rows + copies + secret, DOC)
    stages, docs = {}, documents
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        stages[name] = docs.collect()
    assert {r.doc_id for r in stages["language"]} >= {r[0] for r in rows[:300] + copies}
    assert not any(1000 <= r.doc_id < 1020 for r in stages["language"])
    assert sum(r.doc_id == 4 or 2000 <= r.doc_id < 2005 for r in stages["near_duplicates"]) == 1
    assert not any("hunter2" in r.text for r in stages["secrets"])
    words = Counter()
    for r in stages["mixture"]:
        words[r.source] += len(r.text.split())
    size = sum(len(r.text.split()) for r in stages["secrets"])
    own = sum(len(r.text.split()) for r in stages["secrets"] if r.source == "b")
    assert words["b"] == pytest.approx(min(size * 2 / 7, 3 * own), rel=0.05)
    assert len(stages["tokens"]) == len(stages["mixture"]) and all(r.n_tokens for r in stages["tokens"])
