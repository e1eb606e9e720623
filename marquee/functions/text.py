"""Text column expressions: join-key cleaning, folding and multi-value splits."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\u00a0"

# Unicode white space at either end of a text (Java regex, Unicode classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_title(c) -> Column:
    """The text before the first no-break space (U+00A0); nothing else is removed."""
    return F.substring_index(_col(c), NO_BREAK_SPACE, 1)


def strip_edges(c) -> Column:
    """Remove Unicode white space (including U+00A0) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def fold(c) -> Column:
    """Case- and edge-space-insensitive form of a text, for loose matching."""
    return F.lower(strip_edges(c))


def remove_chars(c, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def split_multivalue(c, delimiter: str = "|") -> Column:
    """Split delimited text into a list, keeping empty tokens ('a||b' -> a, '', b)."""
    return F.split(_col(c), re.escape(delimiter), -1)


def distinct_nonempty(tokens: Column) -> Column:
    """Distinct non-empty, non-null tokens of a list."""
    return F.array_distinct(F.filter(tokens, lambda t: t.isNotNull() & (t != "")))
