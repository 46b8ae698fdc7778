"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without a regular expression. Every code point gets a class (letter, number, white
space, other), and every character becomes a transition function over the few states a piece can be in. Function
composition is associative, so an array of characters is scanned in blocks: first within all blocks at once, then
across the blocks' totals. The state before each character says whether a new piece starts there. Pieces go
through pair merging once per task and are looked up afterwards.

Null and empty texts give no tokens. The text may be of any length; a worker needs about 20 bytes per character of
the longest one.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsight.session import ship_package

# Characters with the Unicode property White_Space; (first, last) ranges of code points.
WHITE_SPACE = [
    (0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
    (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
]

# What a character is, with what follows it taken into account. A white-space run leaves its last character to the
# word after it, if that character is a blank; an apostrophe may open one of the English endings.
LETTER, NUMBER, OTHER, SPACE, BLANK_BEFORE_WORD, SPACE_BEFORE_WORD, ENDING_OF_ONE, ENDING_OF_TWO = range(8)
SYMBOLS = 8

# What the piece that a character belongs to looks like after it.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, PREFIX, ONE_LEFT, TWO_LEFT = range(8)

BLOCK = 64
CHUNK_CHARS = 250_000
CACHED_PIECES = 100_000


@lru_cache(1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8
    )
    for first, last in WHITE_SPACE:
        table[first : last + 1] = SPACE
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the character starts a new piece."""
    if symbol == LETTER:
        if state in (TWO_LEFT, ONE_LEFT):
            return (ONE_LEFT if state == TWO_LEFT else CLOSED), False
        return LETTERS, state not in (LETTERS, PREFIX)
    if symbol == NUMBER:
        return NUMBERS, state not in (NUMBERS, PREFIX)
    if symbol == SPACE:
        return SPACES, state != SPACES
    if symbol in (BLANK_BEFORE_WORD, SPACE_BEFORE_WORD):
        return (PREFIX if symbol == BLANK_BEFORE_WORD else CLOSED), True
    if symbol in (ENDING_OF_ONE, ENDING_OF_TWO) and state not in (OTHERS, PREFIX):
        return (ONE_LEFT if symbol == ENDING_OF_ONE else TWO_LEFT), True
    return OTHERS, state not in (OTHERS, PREFIX)


@lru_cache(1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Composition table of all functions that arise, each function's result from CLOSED, and where pieces start.

    Functions 0-7 are the symbols; 8-15 are the symbols at the start of a text, which forget what came before.
    """
    states = range(8)
    known = [tuple(_step(s, c)[0] for s in states) for c in range(SYMBOLS)]
    known += [(_step(CLOSED, c)[0],) * 8 for c in range(SYMBOLS)]
    number = {}
    for i, f in enumerate(known):
        number.setdefault(f, i)
    rows, i = [], 0
    products = {}
    while i < len(known):
        for j in range(len(known)):
            for a, b in {(i, j), (j, i)}:
                product = tuple(known[b][known[a][s]] for s in states)
                if product not in number:
                    number[product] = len(known)
                    known.append(product)
                products[a, b] = number[product]
        i += 1
    size = len(known)
    rows = np.zeros((size, size), np.int16)
    for (a, b), c in products.items():
        rows[a, b] = c
    starts = np.array([[_step(s, c)[1] for c in range(SYMBOLS)] for s in states])
    return rows, np.array([f[CLOSED] for f in known], np.uint8), starts


def _compose(functions: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Running composition from the left, by blocks."""
    n, size = len(functions), len(table)
    flat = table.ravel()
    padded = np.zeros(-(-n // BLOCK) * BLOCK, np.int16)
    padded[:n] = functions
    lanes = padded.reshape(-1, BLOCK).T.astype(np.int32)
    for i in range(1, BLOCK):
        lanes[i] = flat[lanes[i - 1] * size + lanes[i]]
    if lanes.shape[1] > 1:
        before = _compose(lanes[-1, :-1], table).astype(np.int32)
        lanes[:, 1:] = flat[before * size + lanes[:, 1:]]
    return lanes.T.ravel()[:n]


def piece_starts(texts: list[str]) -> list[np.ndarray]:
    """For each non-empty text, the code points at which its pieces start."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    firsts = np.cumsum([0, *map(len, texts)])
    symbols = _classes()[codes]
    space = symbols == SPACE
    ends = np.zeros(len(codes), bool)
    ends[firsts[1:] - 1] = True
    before_word = space & ~ends
    before_word[:-1] &= ~space[1:]
    symbols[before_word] = np.where(codes[before_word] == 0x20, BLANK_BEFORE_WORD, SPACE_BEFORE_WORD)
    marks = np.flatnonzero(codes == 0x27)
    if len(marks):
        text_end = firsts[np.searchsorted(firsts, marks, "right")]
        after = np.append(codes, [0, 0])
        one = np.where(marks + 1 < text_end, after[marks + 1], 0)
        two = np.where(marks + 2 < text_end, after[marks + 2], 0)
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        symbols[marks[np.isin(one, [ord(c) for c in "stmd"])]] = ENDING_OF_ONE
        symbols[marks[np.logical_or.reduce(pairs)]] = ENDING_OF_TWO
    table, result, starts = _functions()
    functions = symbols.astype(np.int16)
    functions[firsts[:-1]] += SYMBOLS
    states = np.empty(len(codes), np.uint8)
    states[1:] = result[_compose(functions, table)[:-1]]
    states[firsts[:-1]] = CLOSED
    places = np.flatnonzero(starts[states, symbols])
    cuts = np.searchsorted(places, firsts)
    return [places[a:b] - first for a, b, first in zip(cuts[:-1], cuts[1:], firsts[:-1], strict=True)]


class Vocabulary:
    """Token ids of pieces by merging the adjacent pair with the lowest rank, and token bytes of ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.cache: dict[str, bytes] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.ends = np.cumsum([0, *map(len, tokens)])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > 500:
            return self._merge_long([piece[i : i + 1] for i in range(len(piece))])
        get, none = ranks.get, sys.maxsize
        cuts = list(range(len(piece) + 1))
        pairs = [get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            del cuts[i + 1], pairs[i]
            if i:
                pairs[i - 1] = get(piece[cuts[i - 1] : cuts[i + 1]], none)
            if i < len(pairs):
                pairs[i] = get(piece[cuts[i] : cuts[i + 2]], none)
        return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, parts: list[bytes]) -> list[int]:
        """The same order of merges with a heap, so that a piece of n bytes takes n log n steps."""
        import heapq

        ranks, n = self.ranks, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = left + right, b""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := ranks.get(parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return [ranks[p] for p in parts if p]

    def encode(self, text: str, starts: np.ndarray) -> bytes:
        cache, found = self.cache, []
        if len(cache) > CACHED_PIECES:
            cache.clear()
        cuts = starts.tolist()
        for a, b in zip(cuts, [*cuts[1:], len(text)]):
            piece = text[a:b]
            ids = cache.get(piece)
            if ids is None:
                ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
                if len(piece) < 100:
                    cache[piece] = ids
            found.append(ids)
        return b"".join(found)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte of the text at which each token starts, and at last the text's length."""
        return np.cumsum(np.append(0, self.ends[ids + 1] - self.ends[ids]))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        shift = np.repeat(self.ends[ids] - offsets[:-1], np.diff(offsets))
        return self.bytes[shift + np.arange(len(shift))].tobytes()


def _vocabulary(lines: list[str]) -> Vocabulary:
    """The vocabulary of a rank file's lines. Each task parses its own, so that nothing stays in an idle worker."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)})


def _chunks(texts: pd.Series):
    """Lists of texts with about CHUNK_CHARS characters in all."""
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text or "")
        chars += len(chunk[-1])
        if chars >= CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


def _encoded(vocabulary: Vocabulary, chunk: list[str]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """For each text its packed ids, the ids, and their offsets."""
    starts = iter(piece_starts(full) if (full := [text for text in chunk if text]) else [])
    for text in chunk:
        packed = vocabulary.encode(text, next(starts)) if text else b""
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        yield packed, ids, vocabulary.offsets(ids)


def _shared_ranks(spark, ranks_path: str):
    ship_package(spark)
    with open(ranks_path) as lines:
        return spark.sparkContext.broadcast([line for line in lines if line.strip()])


def encoder(spark, ranks_path: str):
    """Two column functions: ``encode(text)`` and ``decode(encoded)``.

    ``encode`` gives a struct of ``ids`` and ``offsets``, both packed as little-endian unsigned 32-bit integers:
    the tokens, and the byte of the UTF-8 text at which each starts (one more at the end: the text's length).
    ``decode`` gives the bytes back. ``ranks_path`` names a file with a base64 token and its rank on each line,
    which the driver reads (a vocabulary is a few MB).
    """
    ranks = _shared_ranks(spark, ranks_path)

    @F.pandas_udf("ids binary, offsets binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(ranks.value)
        for chunk in chain.from_iterable(map(_chunks, batches)):
            encoded = [(packed, offsets.astype("<u4").tobytes()) for packed, _, offsets in _encoded(vocabulary, chunk)]
            yield pd.DataFrame(encoded, columns=["ids", "offsets"])

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(ranks.value)
        unpack = lambda packed: np.frombuffer(packed, "<u4").astype(np.int64)
        for encoded in batches:
            yield pd.Series([vocabulary.decode(unpack(i), unpack(o)) for i, o in zip(encoded.ids, encoded.offsets)], dtype=object)

    return encode, decode


def encode_texts(docs: DataFrame, ranks_path: str, text: str | Column = "text") -> DataFrame:
    """``docs`` with a column ``encoded`` (see :func:`encoder`)."""
    encode, _ = encoder(docs.sparkSession, ranks_path)
    return docs.withColumn("encoded", encode(F.col(text) if isinstance(text, str) else text))


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, digest of the packed ids and digest of the bytes decoded from them.

    Each input row gives one row, repeated ids included; a null text counts as empty. A task encodes and decodes in one worker
    with one vocabulary.
    """
    ranks = _shared_ranks(docs.sparkSession, ranks_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(ranks.value)
        for chunk in chain.from_iterable(map(_chunks, batches)):
            rows = [(len(ids), sha256(packed).hexdigest(), sha256(vocabulary.decode(ids, offsets)).hexdigest()) for packed, ids, offsets in _encoded(vocabulary, chunk)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
