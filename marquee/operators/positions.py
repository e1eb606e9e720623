"""Exact global positions and position-based grades.

A gap-free 0-based position in a total order is the classic "zipWithIndex"
problem. An unpartitioned window would put every row in one task, so instead:

1. range-partition the rows on the full order key plus a unique tie-break, so
   partitions are balanced even when one key value (or one group of identical
   rows) holds a large share of the table;
2. sort within partitions and number rows locally;
3. checkpoint that result to the reliable checkpoint folder, which fixes the
   partition contents for the following steps and cuts lineage;
4. count rows per partition (one row per partition reaches the driver), turn
   the counts into offsets, and broadcast that table (its size is bounded by
   the partition count, not by the data) to add each partition's offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from marquee.session import checkpoint_root


@dataclass
class Positioned:
    """Rows with an exact position column, and the total row count."""

    frame: DataFrame
    rows: int


def _prefix_sums(weight: str):
    """Per sorted partition: the running total of ``weight`` before each row."""

    def run(batches):
        carried = 0
        for batch in batches:
            w = batch[weight].fillna(0).astype("int64")
            batch["_seq"] = w.cumsum() - w + carried
            carried += int(w.sum())
            yield batch

    return run


def global_position(
    df: DataFrame,
    order: list[Column],
    out: str = "position",
    partitions: int | None = None,
    weight: str | None = None,
) -> Positioned:
    """Add ``out``: the 0-based position of each row when sorted by ``order``.

    Rows that tie on the whole of ``order`` are interchangeable only if they are
    identical, so callers should order by enough columns to make that true.

    With ``weight``, each row stands for that many copies: ``out`` is the
    position of its first copy and ``rows`` counts copies. Collapsing repeated
    values into weighted rows first makes the sort much smaller.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # The range partitioner samples its input before the shuffle reads it, so
    # keep the input for those two passes instead of computing it twice.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    full_order = list(order) + [F.col("_tie").asc()]
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # into partitions of its advisory size; merging keeps the range order.
    by_range = keyed.repartitionByRange(partitions, *full_order) if partitions else keyed.repartitionByRange(*full_order)
    ranged = (
        by_range
        .sortWithinPartitions(*full_order)
        .withColumn("_part", F.spark_partition_id())
    )
    if weight is None:
        numbered = ranged.withColumn("_seq", F.monotonically_increasing_id())
        size = F.count(F.lit(1))
    else:
        schema = StructType(list(ranged.schema.fields) + [StructField("_seq", LongType())])
        numbered = ranged.mapInPandas(_prefix_sums(weight), schema)
        size = F.coalesce(F.sum(F.col(weight).cast("bigint")), F.lit(0))
    staged = numbered.drop("_tie").checkpoint(eager=True)
    keyed.unpersist()
    sizes = staged.groupBy("_part").agg(size.alias("rows"), F.min("_seq").alias("first")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running - row["first"]))
        running += row["rows"]
    if not offsets:
        offsets = [(0, 0)]
    shifts = spark.createDataFrame(offsets, "_part int, _shift bigint")
    frame = (
        staged.join(F.broadcast(shifts), "_part")
        .withColumn(out, F.col("_seq") + F.col("_shift"))
        .drop("_part", "_seq", "_shift")
    )
    return Positioned(frame, running)


def band_grade(position: Column, rows: int, gap: int = 1, labels: str = "ABCDE") -> Column:
    """Grade by position in five bands of ``c = rows // 5`` positions.

    Band ``k`` (k = 0..3) covers ``[k*(c+gap), k*(c+gap) + c)`` and everything else
    gets the last label. ``gap=1`` leaves positions c, 2c+1 and 3c+2 outside the
    bands (they fall to the last grade); ``gap=0`` gives contiguous bands where
    the last grade also takes the ``rows % 5`` remainder.
    """
    c = rows // 5
    expr = None
    for k in range(4):
        lo = k * (c + gap)
        cond = (position >= F.lit(lo)) & (position < F.lit(lo + c))
        expr = F.when(cond, labels[k]) if expr is None else expr.when(cond, labels[k])
    return expr.otherwise(labels[4])


def boundary_positions(rows: int) -> list[int]:
    """Band-edge positions whose profits bound each gapped grade, inside [0, rows).

    Below five rows there are no bands (every row is graded E), so only the
    first position is reported.
    """
    if rows < 5:
        return [0] if rows > 0 else []
    c = rows // 5
    cand = [0, c - 1, c + 1, 2 * c + 1, 2 * c + 2, 3 * c + 2, 3 * c + 3, 4 * c + 3, 5 * c - 1]
    return sorted({p for p in cand if 0 <= p < rows})
