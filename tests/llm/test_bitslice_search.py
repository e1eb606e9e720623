"""Bit-sliced search against a sort of all scores."""

import math

import numpy as np

from marquee.llm import bitslice_search
from marquee.llm.bitslice_search import top_k


def brute_force(rows, queries, k):
    def quantised(frame):
        return {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in frame if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}

    rows, out = quantised(rows), []
    for q, v in quantised(queries).items():
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in rows.items() if i != q and len(w) == len(v))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bitslice_search, "BLOCK", 100)
    monkeypatch.setattr(bitslice_search, "TILE", 7)
    rng = np.random.default_rng(0)
    rows = [(int(i), [float(x) for x in rng.normal(0, 0.3, 12)]) for i in rng.permutation(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)] + [(2000 + i, [0.0] * 12) for i in range(9)]
    odd = [(5000, None), (5001, []), (5002, [None] * 12), (5003, [float("nan")] * 12), (5004, [float("inf")] * 12), (None, rows[0][1]), (5005, [1.0, -2.0]), (5010, [900.0, 3.0])]
    frame = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as block")
    got = top_k(frame, frame.filter("vec_id % 10 = 0"), 5).collect()
    assert sorted(map(tuple, got)) == brute_force(rows + odd, [r for r in rows + odd if r[0] is not None and r[0] % 10 == 0], 5)
    assert top_k(frame.limit(0), frame, 5).collect() == [] and top_k(frame, frame.limit(0), 5).collect() == []
