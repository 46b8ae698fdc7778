"""Number of tokens of whole texts, without making the tokens.

A byte-level BPE cuts a text into pieces (words, mostly) and merges bytes only within a piece. So a text has as many tokens as
its pieces have together. The lengths of frequent pieces come from a small hash table that every task receives; it is
looked up for a whole batch at once. All other pieces are encoded by the tokenizer's library and kept in a cache of the
worker. Pieces are never moved between tasks.

The table only saves work: which pieces it holds makes no difference to the counts.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsight.llm.bpe import piece_starts
from tagsight.session import ship_package

# The most frequent words of all texts, found with a sketch that tracks a few times as many in each task.
FREQUENT_WORDS, TRACKED_WORDS = 10_000, 30_000
MERGERS = 200
LONGEST_WORD = 30
SLOT_BITS = 17
CHUNK_CHARS = 500_000
CACHED_PIECES = 500_000

# Such vocabularies write each byte as a character: the visible ones of Latin-1 as they are, the others from U+0100 on.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
HIDDEN = [byte for byte in range(256) if byte not in VISIBLE]
BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(HIDDEN)}

_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2 ** 64
_MIX = np.uint64(0x9E3779B97F4A7C15)


class LengthTable(NamedTuple):
    """Hashes and token counts by slot. Where pieces share a slot, it has the most frequent one."""

    keys: np.ndarray
    lengths: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def piece_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of slices of an array of code points; a slice has the same hash wherever it stands."""
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * _MIX
    mixed ^= mixed >> np.uint64(29)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mixed * _powers(_BASE, len(codes)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)[starts]
    return (found ^ (found >> np.uint64(32))) * _MIX


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class PieceCounter:
    """Counts tokens with a tokenizer's library, a table of frequent pieces and a cache of the others."""

    def __init__(self, definition: str, table: LengthTable | None = None):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition).model
        special = [re.escape(t) for t in special_tokens(definition)]
        self.special = re.compile("|".join(special)) if special else None
        self.table, self.cache = table, {}

    def encoded(self, pieces: Iterable[str]) -> list[int]:
        merge = self.model.tokenize
        return [len(merge(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS))) for piece in pieces]

    def _cached(self, hashes: np.ndarray, slices: list[tuple[int, int]], text: str) -> np.ndarray:
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        cache, keys = self.cache, hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in cache]
        cache.update(zip((keys[i] for i in new), self.encoded(text[slice(*slices[i])] for i in new)))
        return np.array([cache[key] for key in keys], np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text. Special tokens inside a text count as one."""
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        full = [part for group in parts for part in group if part]
        totals = np.array([len(group) - 1 for group in parts], np.int64)
        if not full:
            return totals
        joined = "".join(full)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        places, first, pieces = [], 0, []
        for part, starts in zip(full, piece_starts(full)):
            places.append(starts + first)
            pieces.append(len(starts))
            first += len(part)
        starts = np.concatenate(places)
        ends = np.append(starts[1:], len(codes))
        hashes = piece_hashes(codes, starts, ends)
        lengths = np.zeros(len(hashes), np.int64)
        missing = np.ones(len(hashes), bool)
        if self.table is not None:
            slots = _slots(hashes)
            missing = self.table.keys[slots] != hashes
            lengths = np.where(missing, 0, self.table.lengths[slots].astype(np.int64))
        different, at, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
        at = np.flatnonzero(missing)[at]
        slices = list(zip(starts[at].tolist(), ends[at].tolist()))
        lengths[missing] = self._cached(different, slices, joined)[again]
        of_text = np.repeat(np.arange(len(texts)), [sum(1 for part in group if part) for group in parts])
        np.add.at(totals, np.repeat(of_text, pieces), lengths)
        return totals


def special_tokens(definition: str) -> list[str]:
    """The special tokens of a byte-level BPE; an error if the file describes something else."""
    parts = json.loads(definition)
    splitter, tokens = parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
    usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    plain = not any(t[k] for t in tokens for k in ("lstrip", "rstrip", "single_word", "normalized"))
    if parts.get("normalizer") or not plain or any(splitter.get(k) != v for k, v in usual.items()):
        raise ValueError("token counts need a byte-level BPE without normalisation")
    return sorted((t["content"] for t in tokens), key=len, reverse=True)


def frequent_words(docs: DataFrame) -> dict[str, int]:
    """Words between blanks that are frequent in all texts, with estimated counts.

    Each task keeps a sketch of bounded size, and only sketches are moved. They are merged in two steps, so that the last one has
    no more than ``MERGERS`` to read.
    """
    words = docs.select(F.spark_partition_id().alias("task"), F.explode(F.split("text", " ")).alias("word")).where(F.char_length("word").between(1, LONGEST_WORD))
    sketch = F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("sketch")
    merged = words.groupBy(F.pmod("task", F.lit(MERGERS)).alias("task")).agg(sketch)
    found = merged.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_WORDS}), {FREQUENT_WORDS})").alias("top")).first()
    return {word: n for word, n in found.top} if found else {}


def length_table(words: dict[str, int], definition: str) -> LengthTable:
    """Token counts of the pieces in ``words``, which stand behind a blank."""
    counts, counter = Counter(), PieceCounter(definition)
    listed = [f" {word}" for word in words]
    for word, starts, n in zip(listed, piece_starts(listed) if listed else [], words.values()):
        for a, b in pairwise([*starts.tolist(), len(word)]):
            counts[word[a:b]] += n
    table = LengthTable(np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.uint16))
    pieces = [piece for piece, _ in counts.most_common()][::-1]
    if pieces:
        ends = np.cumsum([len(piece) for piece in pieces])
        hashes = piece_hashes(np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32), np.append(0, ends[:-1]), ends)
        table.keys[_slots(hashes)] = hashes
        table.lengths[_slots(hashes)] = counter.encoded(pieces)
    return table


def _chunks(texts: pd.Series) -> Iterator[list[str]]:
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text or "")
        chars += len(chunk[-1])
        if chars >= CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


def token_count(docs: DataFrame, tokenizer_path: str) -> Column:
    """The number of tokens of ``docs``'s column ``text``, as a column for it; null and empty texts have none.

    ``tokenizer_path`` names a JSON file that describes a byte-level BPE; the driver reads it (a few MB).
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, length_table(frequent_words(docs), definition)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(*shared.value)
        for texts in batches:
            yield pd.Series(np.concatenate([[], *map(counter.count, _chunks(texts))]).astype(np.int64))

    return count(F.col("text"))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``: one row for each row of ``docs``, repeated ids included."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(docs, tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
