"""Licence scans with a positional index of rare words.

Licence notices are short templates of words with a key phrase that must stand in the text. The index holds, for every
template, the positions of its key phrase's rarest words; rarity is measured over all scanned texts. A text is looked
up only by the index's words that it contains. Where the words' places, less their positions in the template, agree,
the template may stand, and the key phrase is then compared word by word. A text with the whole key phrase gets the label;
the rest of the notice may deviate, which only lowers the score.

The scan works row by row on column functions: no text is moved between machines.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A label, the words of a notice, and the key phrase in it, which no text under another licence has."""

    label: str
    notice: str
    phrase: str


# A phrase alone names the licence family wherever it stands.
PHRASES = [
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
]
# Usual notices of common licences, in lower case and without punctuation.
NOTICES = [
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    Template("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge to any person obtaining"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2 0"),
]


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def word_rarity(texts: DataFrame, templates: list[Template]) -> dict[str, float]:
    """Inverse document frequency of the key phrases' words over all rows of ``words``."""
    known = sorted({word for t in templates for word in t.phrase.split()})
    holds = [F.count_if(F.array_contains("words", word)).alias(f"w{i}") for i, word in enumerate(known)]
    counts = texts.agg(F.count("*").alias("n"), *holds).first()
    return {word: math.log((1 + counts.n) / (1 + counts[f"w{i}"])) for i, word in enumerate(known)}


def index_words(template: Template, rarity: dict[str, float], keys: int = 2) -> list[tuple[str, int]]:
    """The key phrase's ``keys`` rarest words, each with its position in the notice."""
    notice, phrase = template.notice.split(), template.phrase.split()
    begin = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)
    places = {word: begin + i for i, word in reversed(list(enumerate(phrase)))}
    return sorted(places.items(), key=lambda p: (-rarity[p[0]], p[1]))[:keys]


def _places(template: Template, index: list[tuple[str, int]]) -> Column:
    """Where the notice's first word stands, or would stand, for every place of the key phrase."""
    notice, phrase = template.notice.split(), template.phrase.split()
    begin = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)

    def shifted(word: str, position: int) -> Column:
        here = F.filter("hits", lambda at: F.element_at("words", at + 1) == word)
        return F.transform(here, lambda at: at - position)

    aligned = reduce(F.array_intersect, [shifted(*key) for key in index])
    same = lambda start: F.slice("words", start + begin + 1, len(phrase)) == F.array(*map(F.lit, phrase))
    return F.filter(aligned, lambda start: (start + begin >= 0) & same(start))


def _agreement(template: Template, start: Column) -> Column:
    """Share of the notice's words that stand in their places when it begins at ``start``."""
    notice = template.notice.split()
    found = [F.try_element_at("words", F.when(start + i >= 0, start + i + 1)) == word for i, word in enumerate(notice)]
    return reduce(lambda a, b: a + b, [F.when(same, 1.0).otherwise(0.0) for same in found]) / len(notice)


def _best_agreement(template: Template, starts: str) -> Column:
    best = F.array_max(F.transform(starts, lambda start: _agreement(template, start)))
    return F.coalesce(best, F.lit(0.0)).alias(starts)


def license_scan(docs: DataFrame, notices: list[Template] = NOTICES) -> DataFrame:
    """Licence phrases and notices in every text.

    ``n_base`` counts the places of :data:`PHRASES`; ``first_word`` and ``last_word`` are the smallest and largest word
    numbers at which one starts, null if none does. ``base_labels`` and ``labels`` (notices too) are sorted and joined by
    commas, and ``score`` is the best agreement with any template. Each row gives one row; null texts have no words.
    """
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    templates = [*PHRASES, *notices]
    rarity = word_rarity(words, templates)
    index = {t: index_words(t, rarity) for t in templates}
    keys = sorted({word for found in index.values() for word, _ in found})
    marked = F.transform("words", lambda word, at: F.when(word.isin(keys), at))
    hits = words.select("doc_id", "words", F.array_compact(marked).alias("hits"))
    placed = hits.select("doc_id", "words", *[_places(t, index[t]).alias(f"t{i}") for i, t in enumerate(templates)])
    best = [_best_agreement(t, f"t{i}") for i, t in enumerate(templates)]
    base = F.flatten(F.array(*[f"t{i}" for i in range(len(PHRASES))]))
    measured = placed.select("doc_id", F.size("words").cast("long").alias("n_words"), base.alias("base"), *best)

    def labels(n: int) -> Column:
        found = [F.when(F.col(f"t{i}") > 0, t.label) for i, t in enumerate(templates[:n])]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))), ",")

    return measured.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base").cast("long").alias("first_word"),
        F.array_max("base").cast("long").alias("last_word"),
        labels(len(PHRASES)).alias("base_labels"),
        labels(len(templates)).alias("labels"),
        F.greatest(*[f"t{i}" for i in range(len(templates))]).alias("score"),
    )
