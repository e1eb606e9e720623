"""Whole-row expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over the given columns, NULL-safe and unambiguous.

    Equal digests identify exact repeats while a shuffle carries 64 hex
    characters per row instead of the row itself.
    """
    parts = [F.coalesce(F.concat(F.lit("v"), F.length(F.col(c).cast("string")).cast("string"), F.lit(":"),
                                 F.col(c).cast("string")), F.lit("n")) for c in columns]
    return F.sha2(F.concat(*parts), 256)
