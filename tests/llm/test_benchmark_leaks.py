"""Spaced-seed leak search against a brute-force comparison of all alignments."""

import math
import random
import re
from itertools import combinations

from marquee.llm.benchmark_leaks import AGREEMENT, MASKS, OVERLAP, SHORT_MASKS, drop_leaked, find_leaks


def words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


def shares_passage(text, item):
    a, b = words(text), words(item)
    n = min(len(b), OVERLAP)
    return any(
        sum(x == y for x, y in zip(a[i : i + n], b[j : j + n], strict=False)) >= math.ceil(AGREEMENT * n)
        for i in range(len(a) - n + 1) for j in range(len(b) - n + 1)
    )


def test_masks_tolerate_two_replacements():
    for bad in combinations(range(OVERLAP), 2):
        assert any(not {start + o for o in mask} & {*bad} for mask in MASKS for start in range(OVERLAP - mask[-1]))


def test_short_masks_tolerate_every_allowed_replacement():
    for n in range(8, OVERLAP):
        for bad in combinations(range(n), n - math.ceil(AGREEMENT * n)):
            assert any(not {start + o for o in mask} & {*bad} for mask in SHORT_MASKS for start in range(n - mask[-1]))


def test_short_items(spark):
    items, docs, expected = [], [], set()
    for n in range(1, OVERLAP):
        item = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        allowed = n - math.ceil(AGREEMENT * n) if n >= 8 else 0
        for k in range(min(n, allowed + 1) + 1):
            for bad in combinations(range(n), k):
                if k <= allowed:
                    expected.add((len(docs), n))
                docs.append((len(docs), " ".join(["before", *("other" if i in bad else w for i, w in enumerate(item)), "after"])))
    # Without spaces: 16 and 5 characters.
    items += [(50, "\u5317\u4eac\u662f\u4e2d\u56fd\u7684\u9996\u90fd\u4e5f\u662f\u4e00\u5ea7\u53e4\u8001\u57ce\u5e02"), (51, "\u6771\u4eac\u30bf\u30ef\u30fc")]
    for item, text in items[-2:]:
        expected.add((len(docs), item))
        docs += [(len(docs), f"\u6211{text}\u5417 yes"), (len(docs) + 1, text[:4])]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_leaks_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([13, 20, 40])))) for i in range(12)] + [(90, None), (91, ""), (92, "too short to tell")]
    docs = []
    for i in range(150):
        text = rng.choices(vocabulary, k=rng.choice([0, 5, 60, 200]))
        if i % 2:
            passage = rng.choice(items[:12])[1].split()
            start = rng.randrange(len(passage) - 12)
            passage = passage[start : start + rng.choice([9, 13, 30])]
            for at in rng.sample(range(len(passage)), rng.choice([0, 1, 2, 4])):
                passage[at] = "replaced"
            text[3:3] = [w.upper() + rng.choice(["", ",", "!"]) for w in passage]
        docs.append((i, " ".join(text)))
    docs += [(None, items[0][1]), (900, None), (901, "x " * 300_000 + items[1][1])]
    frame = spark.createDataFrame(docs + docs[:3], "doc_id long, text string").selectExpr("*", "7 as seed", "8 as item_id")
    found = find_leaks(frame, spark.createDataFrame(items + items[:2], "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert len(found) == len(got)
    assert got == {(d, i) for d, t in docs if d != 901 for i, x in items[:12] if shares_passage(t, x)} | {(901, 1)}


def test_filter_drops_leaks_only(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame([(1, "start " + item, 1), (2, "clean text", 1), (None, item, 1), (None, None, 1), (2, "clean text", 1)], "doc_id long, text string, leaked int")
    kept = drop_leaked(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.filter("text is null or text = 'clean text'").collect()))
    assert drop_leaked(docs, spark.createDataFrame([], "item_id long, text string")).count() == 5
    assert drop_leaked(docs.limit(0), spark.createDataFrame([(1, item)], "item_id long, text string")).count() == 0


def test_short_items_cost_little(spark):
    docs = spark.createDataFrame([(1, "yes " * 5000), (2, "no yes"), (3, "it is a plain answer of six")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "a plain answer of six")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.first_word, r.hits) for r in find_leaks(docs, items).collect()} == {(1, 1, 0, 1), (2, 1, 1, 1), (3, 2, 2, 1)}
    assert {r.doc_id for r in drop_leaked(docs, items).collect()} == {1, 2}
    assert {r.doc_id for r in drop_leaked(docs, items, least_words=1).collect()} == set()
