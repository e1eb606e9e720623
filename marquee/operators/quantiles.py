"""Exact and approximate order statistics per group.

Exact: the k-th smallest value of each group is found by positioning all
(group, value) rows with the range-partitioned global position operator, so no
group - however large - is gathered into one task; each group's first position
comes from a grouped minimum and the wanted row is picked by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.positions import global_position


def values_at_ranks(df: DataFrame, groups: list[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """Per group: for each named fraction p, the value at ascending 1-based rank max(1, ceil(p * n)).

    Equal values are first collapsed into one weighted row per (group, value),
    which Spark combines map-side, so the positioning sorts distinct values
    only and a single pass serves every fraction. Returns one row per group
    with columns ``groups + list(fractions)``.
    """
    counted = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_w"))
    order = [F.col(g).asc() for g in groups] + [F.col(value).asc()]
    positioned = global_position(counted, order, out="_pos", weight="_w").frame
    spans = positioned.groupBy(*groups).agg(F.min("_pos").alias("_first"), F.sum("_w").alias("_n"))
    picks = []
    for name, fraction in fractions.items():
        target = F.greatest(F.lit(1), F.ceil(F.lit(fraction) * F.col("_n"))).cast("bigint")
        picks.append(spans.select(*groups, F.lit(name).alias("_name"), (F.col("_first") + target - 1).alias("_at")))
    wanted = picks[0]
    for extra in picks[1:]:
        wanted = wanted.unionByName(extra)
    hit = (F.col("_at") >= F.col("_pos")) & (F.col("_at") < F.col("_pos") + F.col("_w"))
    found = positioned.join(wanted, groups).filter(hit).select(*groups, "_name", value)
    return found.groupBy(*groups).pivot("_name", list(fractions)).agg(F.first(value))


def value_at_rank(df: DataFrame, groups: list[str], value: str, fraction: float, out: str) -> DataFrame:
    """Per group: the value at ascending 1-based rank max(1, ceil(fraction * n))."""
    return values_at_ranks(df, groups, value, {out: fraction})


def approx_value(col: Column, fraction: float, accuracy: int = 10_000) -> Column:
    """Approximate quantile (a value present in the data; rank error about n/accuracy)."""
    return F.percentile_approx(col, fraction, accuracy)
