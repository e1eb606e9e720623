"""Exact inner-product search over a bit-sliced index.

Vectors are quantised to integers, and the index keeps bit b of attribute d of
all rows in one bitmap. A query adds the bitmaps of its attributes, shifted by
the binary digits of its own values, with carry-save adders; the sum is again a
stack of bitmaps, one for each bit of the score. The best rows are then read
off from the most significant bit downward, and rows that tie at the boundary
are settled by id.

The index is cut into blocks of rows and the queries into tiles, so every task
holds one block and one tile, whatever the number of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of an index block and queries of a tile.
BLOCK, TILE = 1 << 16, 1 << 10


class BitSlicedIndex:
    """Bitmaps of the rows of an integer matrix; ``ids`` must be sorted."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        low = int(rows.min(initial=0))
        self.bits = max(1, int(rows.max(initial=0) - low).bit_length())
        padded = np.zeros((rows.shape[1], -(-len(rows) // 64) * 64), np.int64)
        padded[:, : len(rows)] = (rows - low).T
        planes = [np.packbits(((padded >> b) & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for b in range(self.bits)]
        #: Attribute d, bit b is row d * bits + b.
        self.planes = np.stack(planes, axis=1).reshape(rows.shape[1] * self.bits, -1)
        self.filled = np.packbits(np.arange(padded.shape[1]) < len(rows), bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the inner products with ``query``, lowest bit first, up to a constant that all rows share."""
        # Signed binary digits: few of them are not 0. A negative digit adds the complement.
        value, shift, columns = query.astype(np.int64), 0, {}
        while value.any():
            digit = np.where(value & 1, 2 - (value & 3), 0)
            value = (value - digit) >> 1
            for b in range(self.bits):
                for sign in (1, -1):
                    chosen = np.flatnonzero(digit == sign)
                    if len(chosen):
                        planes = self.planes[chosen * self.bits + b]
                        columns.setdefault(shift + b, []).append(planes if sign == 1 else ~planes)
            shift += 1
        out, at = [], 0
        while at <= max(columns, default=-1):
            stack = np.concatenate(columns.pop(at, [np.zeros((1, len(self.filled)), np.uint64)]))
            while len(stack) > 1:
                third = max(1, len(stack) // 3)
                a, b = stack[:third], stack[third : 2 * third]
                half = a ^ b
                if len(stack) == 2:
                    stack, carry = half, a & b
                else:
                    c = stack[2 * third : 3 * third]
                    stack, carry = np.concatenate([half ^ c, stack[3 * third :]]), (a & b) | (half & c)
                columns.setdefault(at + 1, []).append(carry)
            out.append(stack[0])
            at += 1
        return out

    def top(self, query: np.ndarray, k: int, without: int | None = None) -> np.ndarray:
        """Rows of the k highest scores, ties to smaller ids; rows with the id ``without`` take no part."""
        tied, sure = self.filled.copy(), np.zeros_like(self.filled)
        if without is not None:
            for i in range(*np.searchsorted(self.ids, [without, without + 1])):
                tied[i >> 6] &= ~(np.uint64(1) << np.uint64(i & 63))
        for bitmap in reversed(self.scores(query)):
            above = tied & bitmap
            n = int(np.bitwise_count(sure | above).sum())
            if n > k:
                tied = above
            else:
                sure, tied = sure | above, tied & ~bitmap
                if n == k:
                    return _positions(sure, k)
        sure = _positions(sure, k)
        return np.concatenate([sure, _positions(tied, k - len(sure))])


def _positions(bitmap: np.ndarray, k: int) -> np.ndarray:
    """The first k set positions."""
    words = np.flatnonzero(bitmap)[: max(k, 0)]
    bits = np.unpackbits(bitmap[words].view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(bits)
    return (words[word] * 64 + bit)[: max(k, 0)]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k rows of ``vectors`` with the highest scores.

    Both inputs have (vec_id, embedding). Each component x becomes
    floor(scale * x), and the score is the integer inner product. Ties go to
    the smaller vec_id, and rows with the query's own id take no part.

    Vectors that are null or hold null or non-finite components, rows without
    an id and empty vectors are left out. Repeated rows count once, and vectors
    meet only those of their own length. Other columns are ignored.
    """

    def quantised(frame: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return frame.filter(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)).select(
            F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector")
        ).distinct()

    rows, asked = quantised(vectors), quantised(queries)
    blocks, tiles = -(-vectors.count() // BLOCK) or 1, -(-queries.count() // TILE) or 1
    length = F.size("vector").alias("length")
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("id", "vector", length, spread(blocks).alias("block"), every(tiles).alias("tile"))
    right = asked.select("id", "vector", length, every(blocks).alias("block"), spread(tiles).alias("tile"))

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            rows = rows.sort_by("id")
            index = BitSlicedIndex(rows.column("id").to_numpy(), matrix(rows))
            for query, vector in zip(asked.column("id").to_pylist(), matrix(asked), strict=True):
                best = index.top(vector, k, without=query)
                found.append((np.full(len(best), query), index.ids[best], index.rows[best] @ vector))
        columns = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    grid = ["length", "block", "tile"]
    found = left.groupBy(*grid).cogroup(right.groupBy(*grid)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
