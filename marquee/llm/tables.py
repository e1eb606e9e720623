"""Intermediate tables and the most frequent values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Writes a frame that several steps read to the shared checkpoint folder, and reads it back."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def most_frequent(counts: DataFrame, limit: int, n: str = "n") -> DataFrame:
    """The rows of the highest counts, ``limit`` at most.

    The lowest count that still counts as frequent is a power of two, read off
    the number of rows under each power, so no task has to rank all rows.
    """
    power = F.floor(F.log2(n)).cast("int")
    rows = counts.groupBy(power.alias("power")).count().collect()
    least = 64
    for row in sorted(rows, reverse=True):
        limit -= row["count"]
        if limit < 0:
            break
        least = row["power"]
    return counts.filter(power >= least)


def labelled_sample(rows: DataFrame, counts: dict[int, int], most: int, least: int = 1000, seed: int = 5) -> tuple[DataFrame, dict[int, float]]:
    """(rows with a column ``weight``, share drawn of each label) of rows with a ``label``; ``counts`` has the number of rows of each.

    About ``most`` rows are drawn, one by one, so repeated rows are not drawn all
    together, and at least about ``least`` rows of each label, or all there are.
    Weights make up for different shares. The sample is stored, so it stays the
    same if tasks run again.
    """
    share = min(1.0, most / max(sum(counts.values()), 1))
    shares = {label: min(1.0, max(share, least / n)) for label, n in counts.items()}
    weight = F.lit(1.0)
    for label, drawn in shares.items():
        weight = F.when(F.col("label") == label, share / drawn).otherwise(weight)
    drawn = rows.withColumn("weight", weight)
    return stored(drawn if share == 1 else drawn.sampleBy("label", shares, seed), "labelled-sample"), shares
