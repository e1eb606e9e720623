"""Reading numbers from text cells.

Exports carry numbers as text ('7.3', ' 12 ', '1e3', 'n/a'). Reading goes
through an exact decimal so fractions are cut toward zero ('7.9' -> 7,
'-7.9' -> -7) without turning ANSI casts off; unreadable or out-of-range text
gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated(c, to: str = "int") -> Column:
    """Decimal text (edge spaces ignored, exponent allowed) truncated to an integer type.

    Digits that the decimal type cannot hold are cut off first, because the cast would round them.
    """
    c = F.trim(_col(c))
    c = F.when(F.length(c) > 19, F.regexp_replace(c, r"(\.[0-9]{18})[0-9]+$", "$1")).otherwise(c)
    return c.try_cast(_DECIMAL).try_cast(to)


def to_int(c) -> Column:
    return truncated(c, "int")


def to_long(c) -> Column:
    return truncated(c, "bigint")


def to_double(c) -> Column:
    """Decimal text read as a double; NULL if unreadable (names such as NaN and type suffixes included)."""
    plain = F.trim(_col(c))
    return F.when(plain.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), plain.try_cast("double"))


def whole_number(c) -> Column:
    """Text that is a whole number after trimming edge spaces, as bigint; else NULL."""
    return F.trim(_col(c)).try_cast("bigint")


def unknown_as_null(c: Column, unknown=0) -> Column:
    """Treat a sentinel (0 = unknown budget or revenue) as NULL."""
    return F.when(c != F.lit(unknown), c)
