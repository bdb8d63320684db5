"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls, NEL and every space separator, line and
# paragraph separator, which covers the full-width space U+3000 that trim() leaves.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE = r"[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
_TAG = r"<[^>]+>"


def ustrip(col: Column) -> Column:
    """Strip Unicode white space at both ends (a character-set trim, no regex)."""
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def strip_tags(col: Column) -> Column:
    """Remove every <...> markup tag."""
    return F.regexp_replace(col, _TAG, "")


def is_blank(col: Column) -> Column:
    """True for null or white-space-only text."""
    return col.isNull() | (ustrip(col) == "")


def text_or_empty(col: Column) -> Column:
    """Read a null cell as the empty string, as a blank sheet cell would be."""
    return F.coalesce(col, F.lit(""))
