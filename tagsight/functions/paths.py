"""Path handling: base names, base-name patterns and item ids taken from file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix lengths of the two file kinds: photos are im<id>.jpg, tag files tags<id>.txt.
PHOTO_PREFIX_LEN = 2
TAGS_PREFIX_LEN = 4
PHOTO_PATTERN = "im*.jpg"
TAGS_PATTERN = "tags*.txt"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def glob_to_regex(pattern: str) -> str:
    """A case-sensitive, anchored Java regex for a base-name pattern where '*' is any run of characters."""
    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"


def base_name_matches(path, pattern: str) -> Column:
    """True when the base name of ``path`` matches ``pattern`` ('*' = any characters)."""
    return base_name(path).rlike(glob_to_regex(pattern))


def item_id_from_path(path, prefix_len: int) -> Column:
    """Base name up to its first '.', minus the first ``prefix_len`` characters.

    The prefix is not checked and the id stays a string, so 'im000123.jpg' gives '000123'.
    A base name shorter than the prefix gives ''.
    """
    stem = F.substring_index(base_name(path), ".", 1)
    return F.substring(stem, prefix_len + 1, 1 << 30)
