"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""

from tagsight.functions.arrays import argmax_struct, top_k_struct, valid_probabilities
from tagsight.functions.paths import base_name, base_name_matches, glob_to_regex, item_id_from_path
from tagsight.functions.text import from_latin1, latin1_lines, split_lines

__all__ = [
    "argmax_struct",
    "base_name",
    "base_name_matches",
    "from_latin1",
    "glob_to_regex",
    "item_id_from_path",
    "latin1_lines",
    "split_lines",
    "top_k_struct",
    "valid_probabilities",
]
