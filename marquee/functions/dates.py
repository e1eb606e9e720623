"""Date parts from release-date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(c: Column, start: int, length: int) -> Column:
    part = F.substring(c, start, length)
    return F.when(part.rlike(f"^[0-9]{{{length}}}$"), part.cast("int"))


def text_year(c) -> Column:
    """Characters 1-4 as an integer; NULL when missing or not all digits."""
    return _digits(_col(c), 1, 4)


def text_month(c) -> Column:
    """Characters 6-7 as an integer; NULL when missing or not all digits."""
    return _digits(_col(c), 6, 2)


def iso_date(c) -> Column:
    """The date when the text is exactly yyyy-MM-dd and a real calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date(c) -> Column:
    """True for a proper yyyy-MM-dd date, false otherwise, NULL for NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), iso_date(c).isNotNull())
