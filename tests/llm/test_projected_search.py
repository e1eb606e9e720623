"""Projected search: recall against a sort of all distances, exact scores, odd rows."""

import math

import numpy as np
import pytest

from marquee.llm import projected_search
from marquee.llm.projected_search import chance_seen, nearest, reach


def brute_force(rows, queries, k):
    fit = lambda v: v and any(v) and all(x is not None and math.isfinite(x) for x in v)
    rows = {(i, tuple(float(np.float32(x)) for x in v)) for i, v in rows if i is not None and fit(v)}
    out = {}
    for q, v in rows:
        if q in queries:
            near = sorted((math.dist(v, w), i) for i, w in rows if i != q and len(w) == len(v))
            out[q] = near[:k]
    return out


def test_chi_square_test():
    rng = np.random.default_rng(1)
    drawn = (rng.standard_normal((200_000, projected_search.AXES)) ** 2).sum(axis=1)
    for confidence in (0.5, 0.9, 0.97):
        assert abs(chance_seen(reach(confidence)) - confidence) < 1e-9
        assert abs((drawn <= reach(confidence)).mean() - confidence) < 0.005


@pytest.mark.parametrize("part", [200, 1 << 15])
def test_recall_and_scores(spark, monkeypatch, part):
    monkeypatch.setattr(projected_search, "PART", part)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (20, 24))
    rows = [(int(i), (centres[i % 20] + rng.normal(0, 0.4, 24)).tolist()) for i in rng.permutation(2000)]
    rows += [(3000 + i, rows[0][1]) for i in range(700)] + [(3999, [1e6] * 24)]
    odd = [(5000, None), (5001, []), (5002, [None] * 24), (5003, [float("nan")] * 24), (5004, [float("inf")] * 24), (5005, [0.0] * 24), (None, rows[0][1]), (5010, [1.0, -2.0]), (5020, [3.0, 3.0])]
    frame = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as part")
    expected = brute_force(rows + odd, set(range(0, 6000, 10)), 10)
    got = {}
    for r in nearest(frame, frame.filter("vec_id % 10 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    assert got.keys() == expected.keys()
    hits = sum(len({i for _, i in got[q]} & {i for _, i in near}) for q, near in expected.items())
    assert hits >= 0.95 * sum(map(len, expected.values()))
    for q, near in expected.items():
        assert len(got[q]) == len(near) and got[q] == sorted(got[q])
    assert [i for _, i in got[3010]] == [i for _, i in expected[3010]] and got[3010][-1][0] == 0
    assert [i for _, i in got[5010]] == [5020]


def test_empty_tables(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert nearest(frame.limit(0), frame, 5).collect() == [] and nearest(frame, frame.limit(0), 5).collect() == []
    assert [tuple(r) for r in nearest(frame, frame.limit(1), 5).collect()] == [(1, 1, 2, 1.0)]
