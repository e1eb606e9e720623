"""Merkle trees over rows against a plain recursive version."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from marquee.llm import merkle_manifest
from marquee.llm.merkle_manifest import checked_documents, digest, manifest, place


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root and, for each leaf, its siblings with their side, all by the plain rule."""
    paths, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        for i, inside in enumerate(members):
            for leaf in inside:
                paths[leaf].append((i & 1, nodes[i ^ 1] if i ^ 1 < len(nodes) else ""))
        nodes = [hashed(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], paths


def leaf_of(row):
    fields = (row[0], row[3], row[2], row[4], row[1])
    return hashed(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def documents(n):
    """Made-up documents in groups of very different sizes."""
    langs = [None, "en", "en", "en", "en", "en", "de", "é"]
    return [(7 * i, f"text {i} ß" if i % 5 else None, langs[i % len(langs)], "s" if i % 3 else None, i if i % 4 else None) for i in range(n)] + [(1, "", "one", "s", 0)]


@pytest.mark.parametrize("height", [2, 12])
@pytest.mark.parametrize("n", [0, 5, 90])
def test_matches_plain_trees(spark, scratch, monkeypatch, height, n):
    monkeypatch.setattr(merkle_manifest, "HEIGHT", height)
    rows = documents(n)
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: tree([leaf_of(r) for r in groups[g]]) for g in order}
    root, outer = tree([inner[g][0] for g in order])
    expected = {}
    for at, g in enumerate(order):
        for row, path in zip(groups[g], inner[g][1], strict=True):
            changed = crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
            node = leaf_of((*row[:4], row[4] + 1)) if changed else leaf_of(row)
            for left, other in path + outer[at]:
                node = hashed(other, node) if left else hashed(node, other)
            expected[row[0]] = (leaf_of(row), inner[g][0], root, hashed(*(d for _, d in path + outer[at])), node, not changed)
    assert {r[0]: tuple(r[1:]) for r in checked_documents(spark, scratch).collect()} == expected


def test_every_node_has_its_own_place():
    for levels in range(1, 14):
        places = np.concatenate([place(d, np.arange(1 << d), levels) for d in range(levels)])
        assert sorted(places) == list(range((1 << levels) - 1))


def test_odd_rows(spark):
    rows = [(None, "a", 1), (None, "a", 1), (3, None, 2)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, tree int").withColumn("leaf", digest("doc_id", "tree"))
    got = manifest(frame).collect()
    assert len(got) == 3 and len({r.root for r in got}) == 1 and {r.tree for r in got} == {1, 2}
    assert manifest(frame.limit(0)).collect() == []
