"""Approximate nearest neighbours through a few random projections.

Projecting a difference of two vectors on a random normal direction gives a
normal value whose deviation is their distance (normal values are 2-stable), so
the squared distance after ``AXES`` such projections, over the true one, follows
a chi-square distribution. Vectors close to a query are therefore found in a
space of few dimensions, where a kd-tree works well: rows are verified by true
distance in order of their projected distance, until a row closer than the worst
one held would have turned up by now with the wanted confidence.

The first cuts of the tree divide the rows among tasks, and each task builds the
rest for its part. A query first searches the part it lies in, which bounds how
far its neighbours can be, and then only the parts within reach of the test.
"""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.llm.text_batches import limit_batches

#: Dimensions of the projected space; the chi-square formula below takes an even number.
AXES = 8

#: Rows of a part that one task indexes, and of a leaf of its tree.
PART, LEAF = 1 << 15, 64

#: Projected vectors that the first cuts are chosen by, and the most regions they make.
SAMPLE, REGIONS = 1 << 17, 1 << 11


def chance_seen(ratio: float) -> float:
    """Chance that a row's squared projected distance is at most ``ratio`` times its squared distance."""
    half = ratio / 2
    return 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(AXES // 2))


def reach(confidence: float) -> float:
    """The squared projected distance, over the squared true one, at which the stopping test starts to hold."""
    low, high = 0.0, 1e3
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if chance_seen(middle) >= confidence else (middle, high)
    return high


def project(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """Each row's projections on ``AXES`` random directions, which depend on the vectors' length alone."""
    directions = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((AXES, vectors.shape[1]))
    return np.stack([(vectors * d).sum(axis=1) for d in directions], axis=1)


class Halves:
    """A kd-tree that halves points along their widest axis down to ``leaf`` points, or to ``most`` leaves.

    ``low`` and ``high`` are the corners of the leaves' regions, which fill the
    whole space, and ``members`` the points in each of them.
    """

    def __init__(self, points: np.ndarray, leaf: int, most: int = 1 << 62):
        everywhere = np.full(points.shape[1], np.inf)
        #: (axis, cut, node of the points under the cut, node of the others), or the number of a leaf.
        self.nodes: list = [None]
        todo, done = deque([(0, np.arange(len(points)), -everywhere, everywhere)]), []
        while todo:
            node, at, low, high = todo.popleft()
            part = points[at]
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(at) else 0
            cut = np.partition(part[:, axis], len(at) // 2)[len(at) // 2] if len(at) else 0.0
            under = part[:, axis] < cut
            if len(at) <= leaf or len(todo) + len(done) + 2 > most or not under.any():
                self.nodes[node] = len(done)
                done.append((at, low, high))
                continue
            middle_high, middle_low = high.copy(), low.copy()
            middle_high[axis] = middle_low[axis] = cut
            self.nodes[node] = (axis, cut, len(self.nodes), len(self.nodes) + 1)
            todo += [(len(self.nodes), at[under], low, middle_high), (len(self.nodes) + 1, at[~under], middle_low, high)]
            self.nodes += [None, None]
        self.members = [at for at, _, _ in done]
        self.low, self.high = (np.array([x[i] for x in done]) for i in (1, 2))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """The leaf whose region holds each point."""
        found, todo = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while todo:
            node, at = todo.pop()
            if isinstance(self.nodes[node], int):
                found[at] = self.nodes[node]
            elif len(at):
                axis, cut, left, right = self.nodes[node]
                under = points[at, axis] < cut
                todo += [(left, at[under]), (right, at[~under])]
        return found


def box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    gap = np.maximum(np.maximum(low - point, point - high), 0)
    return (gap * gap).sum(axis=1)


class ProjectedTree:
    """A kd-tree over projected rows, searched outward from a query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray):
        members = Halves(points, LEAF).members
        order = np.concatenate(members)
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.stop = np.cumsum([len(m) for m in members])
        self.start = self.stop - [len(m) for m in members]
        self.low = np.minimum.reduceat(self.points, self.start)
        self.high = np.maximum.reduceat(self.points, self.start)
        self.slack = 1e-9 * float((self.points**2).max())

    def nearest(self, query: int, vector: np.ndarray, point: np.ndarray, k: int, ratio: float, worst: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, squared distances) of the k nearest rows found but for ``query`` itself; rows beyond ``worst`` are not wanted."""
        ids, squares = np.zeros(0, np.int64), np.zeros(0)
        away = box_distance(point, self.low, self.high)
        order = np.argsort(away, kind="stable")
        at, step = 0, 4
        while at < len(order) and away[order[at]] <= ratio * worst + self.slack:
            rows = np.concatenate([np.arange(self.start[i], self.stop[i]) for i in order[at : at + step]])
            projected = ((self.points[rows] - point) ** 2).sum(axis=1)
            rows = rows[(projected <= ratio * worst + self.slack) & (self.ids[rows] != query)]
            found = ((self.vectors[rows] - vector) ** 2).sum(axis=1)
            ids, squares = np.append(ids, self.ids[rows]), np.append(squares, found)
            best = np.lexsort((ids, squares))[:k]
            ids, squares = ids[best], squares[best]
            if len(ids) == k:
                worst = min(worst, squares[-1])
            at, step = at + step, min(step * 2, 64)
        return ids, squares


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _search(rows: DataFrame, asked: DataFrame, k: int, ratio: float) -> DataFrame:
    """(query, id, square): the best rows of each part for the queries sent to it.

    Each part's rows come first and are indexed once; its queries then stream through.
    """

    def run(batches):
        part, tree, kept = None, None, []
        for batch in batches:
            parts = batch.column("part").to_numpy()
            kinds = batch.column("asked").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.append(True, (parts[1:] != parts[:-1]) | (kinds[1:] != kinds[:-1])))
            for start, stop in zip(edges, np.append(edges[1:], batch.num_rows), strict=True):
                run_ = batch.slice(start, stop - start)
                if parts[start] != part:
                    part, tree, kept = parts[start], None, []
                width = len(run_.column("vector")[0])
                ids, vectors, points = run_.column("id").to_numpy(), _matrix(run_.column("vector"), width), _matrix(run_.column("point"), AXES)
                if not kinds[start]:
                    kept.append((ids, vectors, points))
                    continue
                if tree is None and kept:
                    tree, kept = ProjectedTree(*(np.concatenate(x) for x in zip(*kept, strict=True))), []
                if tree is None:
                    continue
                found = [tree.nearest(i, v, p, k, ratio, w) for i, v, p, w in zip(ids, vectors, points, run_.column("worst").to_numpy(), strict=True)]
                columns = np.repeat(ids, [len(x) for x, _ in found]), np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "id", "square"])

    columns = ["part", "id", "vector", "point"]
    both = rows.select(*columns, F.lit(False).alias("asked"), F.lit(0.0).alias("worst")).union(asked.select(*columns, F.lit(True), "worst"))
    return both.repartition("part").sortWithinPartitions("part", "asked").mapInArrow(run, "query long, id long, square double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, confidence: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for each query, by Euclidean distance.

    Both inputs have (vec_id, embedding). Every row of ``vectors`` is indexed,
    and each true neighbour is found with a chance of at least ``confidence``.
    Distances are exact; ties go to the smaller vec_id, and rows with the
    query's own id take no part.

    Vectors that are null, empty, zero or hold null or non-finite components
    and rows without an id are left out. Repeated rows count once, and vectors
    meet only those of their own length. Of equal vectors only the k + 1 with
    the smallest ids can be among the k nearest, so the others need not be
    looked at. Other columns are ignored.
    """
    spark = vectors.sparkSession
    limit_batches(spark)
    ratio = reach(confidence)

    def clean(frame: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        fit = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
        return frame.filter(fit).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).distinct()

    def projected(batches):
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(widths):
                some = batch.filter(pa.array(widths == width))
                points = project(_matrix(some.column("vector"), width))
                lists = pa.ListArray.from_arrays(np.arange(0, points.size + 1, AXES, dtype=np.int32), pa.array(points.ravel()))
                yield pa.RecordBatch.from_arrays([*some.columns, lists], ["id", "vector", "point"])

    place = lambda frame, name: stored(frame.withColumn("vector", F.col("vector").cast("array<double>")).mapInArrow(projected, "id long, vector array<double>, point array<double>"), name)
    copies = Window.partitionBy("vector").orderBy("id")
    rows = place(clean(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"), "projected-rows")
    asked = place(clean(queries), "projected-queries")

    total = rows.count()
    sample = rows.select("point").sample(min(1.0, SAMPLE / max(total, 1)), seed=1).limit(2 * SAMPLE).toArrow()
    points = _matrix(sample.column("point").combine_chunks(), AXES) if sample.num_rows else np.zeros((1, AXES))
    regions = min(REGIONS, -(-total // PART) or 1)
    cuts = Halves(points, -(-len(points) // regions), regions)

    def region(batches):
        for batch in batches:
            yield batch.append_column("region", pa.array(cuts.locate(_matrix(batch.column("point"), AXES))))

    columns = "id long, vector array<double>, point array<double>, region long"
    rows, asked = (x.mapInArrow(region, columns).withColumn("width", F.size("vector")) for x in (rows, asked))
    # A region with more rows than a task should index is dealt out over several parts.
    sizes = rows.groupBy("width", "region").count().collect()
    parts, first = {}, 0
    for r in sorted(sizes):
        n = -(-r["count"] // PART)
        parts[r["width"], r["region"]] = (first, n)
        first += n
    known = spark.createDataFrame([(*key, *value) for key, value in parts.items()], "width int, region long, first long, parts long")
    rows = rows.join(F.broadcast(known), ["width", "region"]).withColumn("part", F.col("first") + F.pmod(F.xxhash64("id"), "parts"))
    home = asked.join(F.broadcast(known), ["width", "region"]).withColumn("part", F.col("first")).withColumn("worst", F.lit(float("inf")))
    bound = _search(rows, home, k, ratio).groupBy(F.col("query").alias("id")).agg(F.when(F.count("square") >= k, F.max("square")).alias("worst"))

    def within_reach(batches):
        for batch in batches:
            points, found = _matrix(batch.column("point"), AXES), []
            for point, width, worst in zip(points, batch.column("width").to_pylist(), batch.column("worst").to_pylist(), strict=True):
                near = np.flatnonzero(box_distance(point, cuts.low, cuts.high) <= ratio * worst * (1 + 1e-9) + 1e-9)
                spans = [parts[width, i] for i in near.tolist() if (width, i) in parts]
                found.append([p for first, n in spans for p in range(first, first + n)])
            yield batch.append_column("near", pa.array(found, pa.list_(pa.int64())))

    bounded = asked.join(bound, "id", "left").select("id", "vector", "point", "width", F.coalesce("worst", F.lit(float("inf"))).alias("worst"))
    sent = bounded.mapInArrow(within_reach, "id long, vector array<double>, point array<double>, width int, worst double, near array<long>")
    found = _search(rows, sent.withColumn("part", F.explode("near")), k, ratio).distinct()
    order = Window.partitionBy("query").orderBy("square", "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.sqrt("square").alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10)
