"""Corpus operators against brute force, round trips and held-out texts. All texts and credentials are made up."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagsight.llm import bpe, chat, inner_products, language, licenses, mixture, near_duplicates, neighbours, quality, secret_scan

DOC = "doc_id long, text string, lang string, source string, n_chars long, size int, m string"


def _docs(spark, texts, lang="en", source="a"):
    rows = [(i, t, lang, source if i % 3 else None, len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


@pytest.fixture(scope="module")
def words():
    rng = np.random.default_rng(5)
    return ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(3000)]


ODD = [None, "", " \n", "!!", "word", "x " * 60_000]


def test_license_places_and_notices(spark):
    texts = [*ODD, "Released under the MIT License. MIT license", "mité license", "under the GNU general public LICENSE, version 3"]
    got = {r.doc_id: r for r in licenses.license_scan(_docs(spark, texts)).collect()}
    assert (got[6].n_base, got[6].first_word, got[6].last_word, got[6].base_labels) == (2, 3, 5, "mit")
    assert (got[7].n_base, got[7].first_word, got[7].score) == (0, None, 0.0)
    assert got[8].base_labels == "gpl" and "gpl-3.0" in got[8].labels
    assert got[0].n_words == 0 and got[5].n_words == 60_000
    assert licenses.license_scan(_docs(spark, [])).count() == 0


def test_key_phrases_give_labels_and_like_notices_do_not(spark):
    texts = [template.phrase for template in licenses.NOTICES]
    texts += ["License: CC BY 4.0", "GNU General Public License\nVersion 3, 29 June 2007", "Mozilla Public License, version 2.0", "subject to the terms of the Mozilla Public License v 1.1"]
    texts += ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"]
    got = [r.labels.split(",") for r in licenses.license_scan(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert all(template.label in labels for template, labels in zip(licenses.NOTICES, got))
    assert got[-5:] == [["cc-by-4.0"], ["gpl", "gpl-3.0"], ["mpl", "mpl-2.0"], ["mpl"], [""]]


def test_secret_places_and_masks(spark):
    texts = [
        *ODD,
        'é PassWord: "abc123xyz" and secret=token: abcdef',
        "AKIA" + "Q" * 16 + " " + "0af" * 8 + " AKIA12",
        "token=abcdefabcdefabcdefabcdef",
    ]
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in secret_scan.secret_digests(docs).collect()}
    assert got[6].spans == "assign:2:22" and got[7].spans == "access:0:20,hex:21:45"
    assert got[8].spans == "assign:0:30,hex:6:30"
    assert got[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert masked[8] == "[secret]" and masked[7] == "[secret] [secret] AKIA12" and masked[0] is None
    assert secret_scan.redact_secrets(docs).columns == docs.columns


def test_private_keys_are_masked_whole(spark):
    # The keys are random characters, made up for this test.
    rng = np.random.default_rng(8)
    lines = ["".join(rng.choice(list("ABCDEFGHIJKLMabcdefghijklm0123456789+/"), n)) for n in [64] * 12 + [18]]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n"
    body = "\n".join(lines) + "=="
    keys = [
        f"{begin}\n{body}\n{end}",
        f"{begin}\n{fields}\n{body}\n{end}",
        "\\n".join([begin, *lines, end]),
        "\n-".join([begin, *lines, end]),
        " ".join([begin, *lines, end]),
        f"{begin}\n{body}",
        f"{begin}\r\n{fields}\r\n{body}",
        "\\n".join([begin, *lines]),
        f"{begin}\n{lines[0][:9]}",
        f"{begin}\n" + "\n".join(lines[:12] * 4000),
        f"{begin}\n" + "\n".join(lines[:12] * 4000) + f"\n{end}",
    ]
    after = "\n\nThe text goes on."
    prose = [f"A file with {begin} is a key.", f"{begin}\n{body}\n-----BEGIN CERTIFICATE-----\nabc"]
    docs = _docs(spark, [f"Before {key}{after}" for key in keys] + [f"{keys[0]} and {keys[5]}"] + prose)
    masked = [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()]
    assert masked[: len(keys)] == [f"Before [secret]{after}"] * len(keys)
    assert masked[len(keys) :] == ["[secret] and [secret]", "A file with [secret] is a key.", "[secret]\n-----BEGIN CERTIFICATE-----\nabc"]


def test_trigram_queries_are_mandatory():
    assert secret_scan.trigram_query("[0-9a-f]+") == []
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [[["aki", "kia"]]]
    assert secret_scan.trigram_query("(abcd|xyz)?q") == []


def test_near_duplicates_match_brute_force(spark, tmp_dir, words):
    rng = np.random.default_rng(1)
    texts = list(ODD)
    for g in range(12):
        base = [words[i] for i in rng.integers(0, len(words), 80)]
        for edits in range(8):
            copy = list(base)
            for i in rng.integers(0, len(copy), edits // 2):
                copy[i] = "changed"
            texts.append(" ".join(copy).upper() if edits % 2 else "\n".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(_docs(spark, texts), f"{tmp_dir}/near").collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert near_duplicates.near_duplicates(_docs(spark, []), f"{tmp_dir}/none").count() == 0


def test_large_buckets_are_searched_in_tiles(spark, tmp_dir, words, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 4)
    texts = [" ".join([*words[:200], f"end{i}"]) for i in range(30)]
    got = near_duplicates.near_duplicates(_docs(spark, texts), f"{tmp_dir}/tiles").collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_one_row_of_each_group_stays(spark, tmp_dir, words):
    a, b, c, d, e, f, g = (" ".join(words[i * 100 : i * 100 + 100]) for i in range(7))
    single = [(1, a), (2, b), (5, c), (None, d), (None, e), (8, None), (8, None), (None, "")]
    spare = [(None, a), (5, b + " end"), (9, a + " end")]
    equal = [(7, f), (7, f), (None, g), (None, g), (None, g)]
    docs = spark.createDataFrame([(t, i, {"k": 1}) for i, t in single + spare + equal], "text string, doc_id long, m map<string, int>")
    got = near_duplicates.first_of_each_group(docs, f"{tmp_dir}/rows")
    order = lambda rows: sorted(rows, key=str)
    assert got.columns == docs.columns and order((r.doc_id, r.text) for r in got.collect()) == order([*single, (7, f), (None, g)])
    unlike = [(None, g + " x"), (None, g + " y"), (3, f), (3, f + " x"), (4, f)]
    got = near_duplicates.first_of_each_group(spark.createDataFrame(unlike, "doc_id long, text string"), f"{tmp_dir}/unlike").collect()
    assert order(r.doc_id for r in got) == [3, None]


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_searches_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 1, (900, 8)).astype(np.float32)
    x[300:600] = x[0]
    odd = [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [None] * 8, 1), (903, [1.0], 1)]
    table = _vectors(spark, [(i, v.tolist(), 1) for i, v in enumerate(x)] + odd)
    w = np.floor(x.astype(float) * 256).astype(int)
    integers = inner_products.integer_weights(table)
    small = inner_products.top_products(integers, integers.where("vec_id % 50 = 0"), 5, group_rows=200, query_rows=7).collect()
    for q in range(0, 900, 50):
        scores = w @ w[q]
        ids = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in sorted(small, key=lambda r: r.rank) if r.query_id == q] == [(i, scores[i]) for i in ids]
    near = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, sample_rows=500, leaf_rows=64, task_rows=100).collect()
    hits = 0
    for q in range(0, 900, 100):
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        ids = [i for i in np.lexsort((np.arange(900), d)) if i != q][:10]
        found = [r.vec_id for r in sorted(near, key=lambda r: r.rank) if r.query_id == q]
        assert len(found) == 10
        hits += len(set(ids) & set(found))
    assert hits >= 81
    assert neighbours.nearest_neighbours(_vectors(spark, odd[:3]), F.lit(True)).count() == 0
    assert inner_products.best_products(_vectors(spark, odd[:3])).count() == 0


def test_language_and_quality_on_held_out_texts(spark, tmp_dir, words):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        body = " ".join(words[j] for j in rng.integers(0, 1500, 40))
        if i % 2:
            body = body.translate(str.maketrans("abcde", "vwxyz"))
        rows.append((i, body + (" ###" * int(rng.integers(10, 20)) if i % 4 == 0 else "."), "xx" if i % 2 else "yy"))
    rows += [(400 + i, t, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.language_predictions(docs, F.col("doc_id") % 5 != 0).collect()}
    assert np.mean([got[i].lang_pred == rows[i][2] for i in range(0, 400, 5)]) > 0.95
    assert [got[400 + i].lang_pred for i in range(4)] == ["und"] * 4 and not got[400].accepted
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r for r in quality.quality_scores(docs, labels, F.col("doc_id") % 5 != 0, f"{tmp_dir}/q").collect()}
    assert np.mean([scored[i].predicted == int(i % 4 > 0) for i in range(0, 400, 5)]) > 0.95
    assert len(scored) == 406 and all(0 <= r.score <= 1 for r in scored.values())
    assert quality.quality_scores(docs.limit(0), labels, F.lit(True), f"{tmp_dir}/e").count() == 0
    assert language.language_predictions(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("learned", [1, 2, 3])
def test_other_languages_are_rejected(spark, learned):
    # Made-up languages: random words, each language from its own syllables.
    rng = np.random.default_rng(9)
    syllables = [["".join(rng.choice(list("abcdefghiklmnoprstuvz"), 3)) for _ in range(40)] for _ in range(5)]
    text = lambda own: " ".join("".join(rng.choice(own, 2)) for _ in range(60))
    rows = [(i, text(syllables[i % learned]), f"l{i % learned}") for i in range(600)]
    rows += [(600 + i, text(syllables[3 + i % 2]), None) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.language_predictions(docs, F.col("doc_id") % 7 != 0).collect()}
    assert np.mean([got[i].accepted and got[i].lang_pred == rows[i][2] for i in range(0, 600, 7)]) > 0.98
    assert not any(got[600 + i].accepted for i in range(100))


def test_chat_examples_read_back(spark):
    mark = "<|im_end|>\n<|im_start|>assistant <\\| 100%"
    turns = [(1, 0, "system", mark), (1, 1, "assistant", mark), (1, 2, "assistant", "b"), (1, 3, "user", None), (2, None, None, "only"), (3, 0, "a\n%0A<|", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.chat_examples(table)
    assert sorted((r.conv_id, r.example, r.n_turns) for r in examples.collect()) == [(1, 0, 2), (1, 1, 3), (1, 2, 4), (2, 0, 1), (3, 0, 1)]
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256("".join(t for r, t in own if r == "assistant").encode()).hexdigest()
    assert chat.conversation_digests(chat.chat_examples(table.limit(0))).count() == 0


def test_mixture_reaches_targets(spark, tmp_dir):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(0, 40)), [None, "a", "b", "c"][min(3, i % 9)]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.taken_words(docs, f"{tmp_dir}/m").collect()
    again = mixture.taken_words(docs.repartition(5), f"{tmp_dir}/m2").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    for source in {r.source_size for r in got}:
        own = [r for r in got if r.source_size == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20 and all(r.taken <= 3 * r["size"] for r in own)
    copies = mixture.mixed_documents(docs, f"{tmp_dir}/m3")
    assert copies.columns == docs.columns and copies.select(F.sum(mixture.word_count(F.col("text")))).first()[0] == sum(r.taken for r in got)
    assert mixture.allocate({"a": 10, "b": 100}, {"a": 5, "b": 1}) == {"a": 30, "b": 80}
    assert mixture.taken_words(docs.limit(0), f"{tmp_dir}/m4").count() == 0


def test_bpe_equals_reference_encoder(spark):
    import os

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(6)
    texts = ["".join(rng.choice(list(" \n\t''srtvel1٣é!? 　\x1c漢\U0001f600"), 40)) for _ in range(300)] + ODD + ["ab" * 4000]
    for row in bpe.round_trip_digests(_docs(spark, texts), path).collect():
        text = texts[row.doc_id] or ""
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
