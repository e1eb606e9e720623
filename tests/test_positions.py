"""Exact global positions and band grades."""

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.positions import band_grade, boundary_positions, global_position


@pytest.mark.parametrize("partitions", [5, None])
def test_positions_match_a_full_sort_under_skew(spark, partitions):
    rng = random.Random(3)
    # a third of the rows share one key, and some rows are exact copies
    rows = [(1000, "hot", i % 3) for i in range(400)]
    rows += [(rng.randint(-50, 50), f"k{rng.randint(0, 40)}", rng.randint(0, 2)) for _ in range(800)]
    rows += [(None, "null", 0)] * 5
    df = spark.createDataFrame(rows, "v int, k string, w int").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc(), F.col("w").asc()]
    got = global_position(df, order, partitions=partitions)
    assert got.rows == len(rows)
    mine = sorted((r["position"], r["v"], r["k"], r["w"]) for r in got.frame.collect())
    brute = df.withColumn("position", F.row_number().over(Window.orderBy(*order)) - 1)
    want = sorted((r["position"], r["v"], r["k"], r["w"]) for r in brute.collect())
    assert mine == want
    assert [p for p, *_ in mine] == list(range(len(rows)))


def test_positions_of_empty_input(spark):
    got = global_position(spark.createDataFrame([], "v int"), [F.col("v").asc()])
    assert got.rows == 0 and got.frame.count() == 0


def _grades(spark, n, gap):
    df = spark.range(n).withColumnRenamed("id", "position")
    return "".join(r["g"] for r in df.select(band_grade(F.col("position"), n, gap=gap).alias("g")).orderBy("position").collect())


def test_band_grades_with_and_without_gap(spark):
    assert _grades(spark, 4, 1) == "EEEE"
    assert _grades(spark, 10, 1) == "AAEBBECCED"
    assert _grades(spark, 20, 1) == "AAAAEBBBBECCCCEDDDDE"
    assert _grades(spark, 10, 0) == "AABBCCDDEE"
    assert _grades(spark, 20, 0) == "AAAABBBBCCCCDDDDEEEE"


def test_boundary_positions():
    assert boundary_positions(3810) == [0, 761, 763, 1525, 1526, 2288, 2289, 3051, 3809]
    assert boundary_positions(3) == [0]


def test_weighted_positions_count_copies(spark):
    rows = [("a", 3, 5), ("a", 1, 1), ("b", 2, 1000), ("b", 2, 0), ("c", None, 2)]
    df = spark.createDataFrame(rows, "g string, v int, w long").repartition(3)
    got = global_position(df, [F.col("g").asc(), F.col("v").asc_nulls_last(), F.col("w").asc()], partitions=2, weight="w")
    assert got.rows == sum(r[2] for r in rows)
    # brute force: expand each row into its copies and sort
    expanded = sorted([(g, v if v is not None else 10**9, w) for g, v, w in rows for _ in range(w)])
    firsts = {}
    for i, key in enumerate(expanded):
        firsts.setdefault(key, i)
    for r in got.frame.collect():
        if r["w"] > 0:
            key = (r["g"], r["v"] if r["v"] is not None else 10**9, r["w"])
            assert r["position"] == firsts[key]
