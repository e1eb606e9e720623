"""Repeated byte strings against a count of all strings."""

import random
from collections import defaultdict

from marquee.llm.repeated_bytes import cut_repeated_bytes, repeated_intervals


def brute_force(rows, n):
    places = defaultdict(set)
    raws = [(i, (t or "").encode()) for i, t in rows]
    for i, raw in raws:
        for p in range(len(raw) - n + 1):
            places[raw[p : p + n]].add((i, p))
    out = []
    for i, raw in raws:
        gone = bytearray(len(raw))
        for p in range(len(raw) - n + 1):
            if len(places[raw[p : p + n]]) > 1:
                gone[p : p + n] = b"\1" * n
        starts = sum(gone[p] and not (p and gone[p - 1]) for p in range(len(raw)))
        out.append((i, len(raw), starts, bytes(b for b, g in zip(raw, gone, strict=True) if not g)))
    return sorted(out, key=str)


def test_intervals_match_counting():
    rng = random.Random(8)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(40))) for _ in range(30)] + [b"", b"aaaaaaaaaa"]
    for n in (1, 3, 8, 15):
        places = defaultdict(list)
        for i, t in enumerate(texts):
            for p in range(len(t) - n + 1):
                places[t[p : p + n]].append((i, p))
        got = repeated_intervals(texts, n)
        assert sorted(zip(*(x.tolist() for x in got), strict=True)) == sorted(x for v in places.values() if len(v) > 1 for x in v)


def test_cuts_match_brute_force(spark):
    rng = random.Random(12)
    letters = "abcdef é\n"
    shared = ["".join(rng.choices(letters, k=n)) for n in (190, 200, 230, 600)]
    rows = []
    for i in rng.sample(range(1000), 90):
        text = "".join(rng.choices(letters, k=rng.choice([0, 50, 300, 900])))
        for passage in rng.choices(shared, k=rng.choice([0, 1, 2])):
            if rng.random() < 0.4:
                at = rng.randrange(len(passage))
                passage = passage[:at] + "X" + passage[at + 1 :]
            at = rng.randrange(len(text) + 1)
            text = text[:at] + passage + text[at:]
        rows.append((i, text))
    rows += [(2000 + i, rows[3][1]) for i in range(12)] + [(None, rows[5][1]), (None, None), (3000, ""), (3001, "ab" * 3000), rows[7], rows[7]]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as rank", "3 as cuts").repartition(5)
    got = [(r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in cut_repeated_bytes(frame).collect()]
    assert sorted(got, key=str) == brute_force(rows, 200)
    assert cut_repeated_bytes(frame.limit(0)).collect() == []
