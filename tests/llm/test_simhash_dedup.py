"""SimHash near-duplicates against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marquee.llm import simhash_dedup
from marquee.llm.simhash_dedup import near_bits, near_duplicates, spanning_links, _planes


def plain_fingerprint(text, width=4):
    table = {i: i + 32 for i in range(65, 91)}
    words = [w for w in "".join(c if c not in " \t\n\r\x0b\x0c" else " " for c in (text or "")).translate(table).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows, radius=4):
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[b] > label[a]:
                    label[b], changed = label[a], True
    return {i: (f"{prints[i]:016x}", label[i]) for i in prints}


def made_up_rows():
    """Invented texts: near copies, exact copies, empty, short and very long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 5, 200, 400]))
        rows.append((i * 3, " ".join(words)))
        if i % 4 == 0:
            words[len(words) // 2] = "Other"
            rows.append((i * 3 + 1, "\n".join(words)))
            rows.append((i * 3 + 2, rows[-1][1].upper()))
    return rows + [(500, None), (501, ""), (502, " \t "), (503, "Über all ÄB"), (504, "x y " * 100_000)]


def test_components_match_brute_force(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows + [(None, "no id"), rows[0]], "doc_id long, text string").selectExpr("*", "1 as id", "'x' as node")
    out = near_duplicates(frame).collect()
    assert len(out) == len(rows) + 2
    expected = plain_components(rows)
    for r in out:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.fingerprint, r.component_id) == expected[r.doc_id]


def test_crowded_keys_are_dealt_as_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "TILE", 7)
    rows = made_up_rows()
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == plain_components(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_planes_agree_with_popcount(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 9), replace=False)) for _ in range(150)], np.uint64)
    values = np.unique(base[rng.integers(0, 40, 150)] ^ flips)
    near = near_bits(values, _planes(values), radius)
    bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, : len(values)].astype(bool)
    assert (bits == (np.bitwise_count(values[:, None] ^ values[None]) <= radius)).all()
    a, b = spanning_links(values, radius)
    assert len(a) < len(values)
