"""A Merkle tree over the rows of a dataset, with a proof for every row.

The rows of each group are the leaves of a tree in which every two consecutive
nodes are hashed into one, and the roots of the groups are the leaves of a last
tree. A row's digest and its proof, the siblings on the way up, give the root
of the dataset, so a changed row shows without reading any other.

Trees are cut into aligned subtrees. A task hashes one subtree, and the roots of
all subtrees are the leaves of the next level. Subtrees are stored in van Emde
Boas order: cut at half height, the top part first and then the parts below it
one after another, each laid out in the same way. Nodes that a path passes lie
close together whatever the size of a page or cache line, and a node's place
follows from its depth and number alone.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.llm.text_batches import limit_batches
from marquee.operators.positions import global_position

#: Rounds of hashing in a stored subtree, which has two to this power leaves at most.
HEIGHT = 12


def place(depth: int, number: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes of a depth lie in a stored tree of so many levels; the root has depth 0."""
    if levels == 1:
        return np.zeros_like(number)
    top = levels // 2
    if depth < top:
        return place(depth, number, top)
    below, part = depth - top, levels - top
    start = (1 << top) - 1 + (number >> below) * ((1 << part) - 1)
    return start + place(below, number & ((1 << below) - 1), part)


def grow(leaves: list[bytes], height: int) -> bytes:
    """The stored tree over hexadecimal digests after ``height`` rounds; absent nodes are zero bytes."""
    tree = np.zeros((2 << height) - 1, "S64")
    for depth in range(height, -1, -1):
        tree[place(depth, np.arange(len(leaves)), height + 1)] = leaves
        leaves = [sha256(b"".join(leaves[i : i + 2])).hexdigest().encode() for i in range(0, len(leaves), 2)]
    return tree.tobytes()


def siblings(tree: bytes, leaves: int) -> list[bytes]:
    """Each leaf's way to the root: a step is ``L`` or ``R`` and the sibling on that side, or ``-`` without one."""
    nodes = np.frombuffer(tree, "S64")
    height = len(nodes).bit_length() - 1
    steps, number, row = [], np.arange(leaves), leaves
    for depth in range(height, 0, -1):
        other = number ^ 1
        digest = nodes[place(depth, np.minimum(other, row - 1), height + 1)]
        step = np.char.add(np.where(number & 1, b"L", b"R"), digest)
        steps.append(np.where(other < row, step, b"-").tolist())
        number, row = number >> 1, (row + 1) >> 1
    return [b"".join(s) for s in zip(*steps, strict=True)] if steps else [b""] * leaves


def _grown(nodes: DataFrame, widest: int) -> list[DataFrame]:
    """The subtrees over (tree, position, digest, n, item), level by level; ``n`` counts the leaves of a tree, ``widest`` those of the largest."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        n = rows.column("n")[0].as_py()
        height = min((n - 1).bit_length(), HEIGHT)
        tree = grow([x.encode() for x in rows.column("digest").to_pylist()], height)
        items = rows.column("item").combine_chunks()
        items = items if isinstance(items, pa.Array) else items.chunk(0)
        columns = {"tree": rows.column("tree")[:1], "part": rows.column("part")[:1], "n": pa.array([n]), "nodes": pa.array([tree]), "root": pa.array([tree[:64].decode()])}
        return pa.table(columns | {"items": pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), items)})

    levels = []
    while True:
        item = nodes.schema["item"].dataType.simpleString()
        parts = nodes.withColumn("part", F.shiftright("position", HEIGHT)).groupBy("tree", "part")
        schema = f"tree long, part long, n long, nodes binary, root string, items array<{item}>"
        levels.append(stored(parts.applyInArrow(build, schema), "subtrees"))
        if widest <= 1 << HEIGHT:
            return levels
        widest = -(-widest >> HEIGHT)
        rest = F.shiftright(F.col("n") + ((1 << HEIGHT) - 1), HEIGHT)
        nodes = levels[-1].select("tree", F.col("part").alias("position"), F.col("root").alias("digest"), rest.alias("n"), F.lit(0).alias("item"))


def _proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, position, item, proof, subroot) of every leaf; ``above`` has (tree, part, proof, subroot) of the highest subtrees."""

    def open_(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                tree, part, nodes, proof, subroot = (batch.column(c)[row].as_py() for c in ("tree", "part", "nodes", "proof", "subroot"))
                items = batch.column("items")[row].values
                proofs = [(p + proof.encode()).decode() for p in siblings(nodes, len(items))]
                same = [pa.array([x] * len(items), kind) for x, kind in ((tree, pa.int64()), (subroot, pa.string()))]
                position = pa.array((part << HEIGHT) + np.arange(len(items)))
                yield pa.RecordBatch.from_arrays([same[0], position, items, pa.array(proofs, pa.string()), same[1]], ["tree", "position", "item", "proof", "subroot"])

    for level in reversed(levels):
        item = level.schema["items"].dataType.elementType.simpleString()
        parts = level.select("tree", "part", "nodes", "items").join(above, ["tree", "part"])
        leaves = parts.mapInArrow(open_, f"tree long, position long, item {item}, proof string, subroot string")
        above = leaves.select("tree", F.col("position").alias("part"), "proof", "subroot")
    return leaves


def digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as text, after its number of UTF-8 bytes and a colon; null is ``-``."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    steps = F.regexp_extract_all(proof, F.lit("[LR][0-9a-f]{64}|-"), 0)
    sibling = lambda step: F.substring(step, 2, 64)
    both = lambda node, step: F.when(step.startswith("L"), F.concat(sibling(step), node)).otherwise(F.concat(node, sibling(step)))
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(both(node, step), 256))


def manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to rows that have their digest in ``leaf``.

    Each value of ``group`` has a tree of its own, with its rows sorted by
    ``order`` and then by digest; a missing value is a group too and comes
    first, like missing values of ``order``. The groups' roots are sorted by
    value. A node without a neighbour is hashed alone, and a single leaf is its
    own root. ``proof`` is a text of steps upward, read by ``folded``. Repeated
    rows are leaves of their own, and all other columns are kept, except that
    earlier columns of the three new names are replaced.
    """
    spark = rows.sparkSession
    limit_batches(spark)
    new = ["subroot", "root", "proof"]
    kept = F.struct(*[c for c in rows.columns if c not in new]).alias("item")
    rows = rows.select(kept, F.col(group).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("digest"))
    placed = global_position(rows, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.asc("digest")])
    if not placed.rows:
        return rows.select("item.*", *[F.lit("").alias(c) for c in new])
    groups = placed.frame.groupBy("group").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("n"))
    groups = global_position(groups, [F.col("start")], out="tree")
    widest = groups.frame.agg(F.max("n")).first()[0]
    nodes = placed.frame.alias("a").join(groups.frame.alias("b"), F.col("a.group").eqNullSafe(F.col("b.group")))
    levels = _grown(nodes.select("tree", (F.col("position") - F.col("start")).alias("position"), "digest", "n", "item"), widest)
    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("root").alias("digest"), F.lit(groups.rows).cast("long").alias("n"), F.col("root").alias("item"))
    last = _grown(subroots, groups.rows)
    root = last[-1].first()["root"]
    above = _proven(last, spark.createDataFrame([(0, 0, "", "")], "tree long, part long, proof string, subroot string"))
    above = above.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("part"), "proof", F.col("item").alias("subroot"))
    return _proven(levels, above).select("item.*", "subroot", F.lit(root).alias("root"), "proof")


def checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a seventh of them have a wrong number of characters."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    wrong = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    altered = F.when(wrong, digest("doc_id", "source", "lang", F.try_add("n_chars", F.lit(1)), "text"))
    rows = docs.select("doc_id", "lang", digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"), altered.alias("altered"))
    proven = manifest(rows).withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("proof")))
    siblings = F.sha2(F.regexp_replace("proof", "[LR-]", ""), 256)
    return proven.select("doc_id", "leaf", "subroot", "root", siblings.alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
