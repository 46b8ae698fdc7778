"""Token counts against the tokenizer's own library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tagsight.llm import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _expected(path, texts):
    encode = Tokenizer.from_file(path).encode
    return [len(encode(text or "", add_special_tokens=False).ids) for text in texts]


def _texts():
    draw = random.Random(4)
    parts = [*"ab'sdtrevml  \n\t!.,12é漢😀²̈　​\x85\x1c", "<|endoftext|>", " the", " reads", " unfrequented"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    return [None, "", " ", "<|endoftext|>", "x" * 3000, " " * 3000 + "a", "the reads " * 30_000, *texts]


def test_counts_equal_the_library(spark, path):
    texts = _texts()
    schema = "doc_id long, text string, n_tokens int, word string"
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], schema)
    got = {r.doc_id: r for r in token_counts.token_counts(docs, path).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == _expected(path, texts)
    assert [got[i].n_bytes for i in range(len(texts))] == [len((text or "").encode()) for text in texts]
    assert got[6].over_limit and not got[1].over_limit
    assert token_counts.token_counts(spark.createDataFrame([], schema), path).count() == 0


def test_the_table_changes_no_count(path):
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    texts = [text or "" for text in _texts()]
    table = token_counts.length_table({"the": 9, "reads": 5, "unfrequented,": 2, "the.": 1}, definition)
    assert 4 <= (table.keys > 0).sum() <= 6 and table.lengths.max() > 1
    with_table = token_counts.PieceCounter(definition, table)
    assert with_table.count(texts).tolist() == token_counts.PieceCounter(definition).count(texts).tolist()


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.special_tokens('{"pre_tokenizer": {"type": "Whitespace"}, "added_tokens": []}')
