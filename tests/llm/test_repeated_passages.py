"""Repeated passages against a brute-force search over all windows."""

import random
import re

from marquee.llm.repeated_passages import cut_repeats


def brute_force(rows, window):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        rank = i if i is not None else 1 << 70
        for p in range(len(words) - window + 1):
            key = tuple(words[p : p + window])
            first[key] = min(first.get(key, (rank, p)), (rank, p))
    out = []
    for i, words in texts:
        rank, gone = i if i is not None else 1 << 70, set()
        for p in range(len(words) - window + 1):
            if first[tuple(words[p : p + window])] < (rank, p):
                gone.update(range(p, p + window))
        out.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    return sorted(out, key=str)


def test_cuts_match_brute_force(spark):
    rng = random.Random(11)
    vocabulary = [*"abcdefg", "Über", "naïve", *("".join(rng.choices("xyz", k=5)) for _ in range(200))]
    shared = [rng.choices(vocabulary, k=n) for n in (19, 20, 21, 60, 150)]
    rows = []
    for i in rng.sample(range(1000), 160):
        words = rng.choices(vocabulary, k=rng.choice([0, 10, 80, 300]))
        for passage in rng.choices(shared, k=rng.choice([0, 1, 3])):
            passage = list(passage)
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "edited"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(2000 + i, rows[0][1]) for i in range(20)] + [(None, rows[1][1]), (None, None), (3000, ""), (3001, "one line " * 20_000), rows[2], rows[2]]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as rank", "3 as cuts").repartition(7)
    assert sorted([tuple(r) for r in cut_repeats(frame).collect()], key=str) == brute_force(rows, 20)


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
