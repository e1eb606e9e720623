"""Equal-width binning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(value: Column, start: int, width: int, bins: int) -> Column:
    """1-based bin of ``value`` among ``bins`` intervals of ``width`` from ``start``.

    Both end bins are open: values below ``start`` fall in bin 1 and values past
    the last edge in bin ``bins``.
    """
    raw = F.floor((value - F.lit(start)) / F.lit(width)) + 1
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int")


def bin_low(bin_no: Column, start: int, width: int) -> Column:
    """Nominal lower edge of a 1-based bin."""
    return (F.lit(start) + F.lit(width) * (bin_no - 1)).cast("bigint")
