"""Byte-exact line splitting of file content.

Content is decoded as ISO-8859-1, which maps every byte to one character and back, so splitting never
alters bytes: invalid UTF-8 and byte-order marks survive. Multi-byte UTF-8 sequences never contain the
bytes CR (0x0D) or LF (0x0A), so splitting the Latin-1 text splits the UTF-8 text at the same places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = r"\r\n|\n|\r"
_BYTES = "ISO-8859-1"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latin1_lines(content) -> Column:
    """Lines of binary ``content`` as Latin-1 strings.

    Splits at CRLF, LF or CR (CRLF is one line end) and drops only an empty piece after the final line
    end, so inner blank lines stay. Empty content gives an empty array.
    """
    pieces = F.split(F.decode(_col(content), _BYTES), LINE_END, -1)
    n = F.size(pieces)
    return F.when(F.element_at(pieces, -1) == F.lit(""), F.slice(pieces, 1, n - 1)).otherwise(pieces)


def from_latin1(piece) -> Column:
    """Turn a Latin-1 piece back into a string holding the original bytes."""
    return F.encode(_col(piece), _BYTES).cast("string")


def split_lines(content) -> Column:
    """``latin1_lines`` with every line turned back into its original bytes, as array<string>."""
    return F.transform(latin1_lines(content), from_latin1)
