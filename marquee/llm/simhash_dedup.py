"""Near-duplicate texts by SimHash fingerprints, compared in vertical bit planes.

A text's fingerprint has 64 bits: bit i is set if it is set in more than half
of the hashes of the text's word shingles. Fingerprints within ``radius``
differing bits are linked, and documents are grouped by following links.

The search is exact. The 64 bits are cut into more blocks than the radius, so
two linked fingerprints agree on some set of whole blocks; fingerprints are
compared only where they agree on one. A comparison keeps bit i of many
fingerprints in one array of machine words, adds up differing bits of 64
fingerprints at a time with carry-save counters, and stops as soon as every
distance of the tile exceeds the radius.

Equal fingerprints are compared once, so copies cost nothing. A set of blocks
shared by very many fingerprints is dealt out as pairs of tiles. Links leave a
task as a spanning forest, never as all pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from marquee.llm.text_batches import bounded, limit_batches
from marquee.operators.components import linked_components
from marquee.session import checkpoint_root

#: Distinct fingerprints compared as one tile.
TILE = 1 << 13


def fingerprint(text: str | None, width: int, seed: int = 42) -> int:
    """The 64-bit fingerprint of one text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= width:
        return xxh64_intdigest(b" ".join(words), seed)
    n = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        # Up to 255 rows add up within a byte.
        ones += np.add.reduceat(bits, range(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) of every row."""

    def run(batches):
        for batch in bounded(batches, "text"):
            values = np.array([fingerprint(x.as_py(), width) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    limit_batches(docs.sparkSession)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, StructType([chosen.schema["id"], StructField("fingerprint", LongType())]))


def _planes(values: np.ndarray) -> np.ndarray:
    """Row i: bit i of all values, packed into 64-bit words."""
    padded = np.zeros(-len(values) % 64 + len(values), np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def near_bits(rows: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Packed matrix: bit j of row i is set if value j of ``planes`` is within ``radius`` bits of ``rows[i]``."""
    shape = (len(rows), planes.shape[1])
    counters = [np.zeros(shape, np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(shape, np.uint64)
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    for i in range(0, 64, 2):
        a = planes[i] ^ (((rows >> np.uint64(i)) & np.uint64(1)) * ones)[:, None]
        b = planes[i + 1] ^ (((rows >> np.uint64(i + 1)) & np.uint64(1)) * ones)[:, None]
        if not counters:
            over |= a | b
        else:
            # Carry-save: two differing bits and the lowest counter make a new lowest counter and one carry.
            half = a ^ b
            carry = (a & b) | (half & counters[0])
            counters[0] ^= half
            for k in range(1, len(counters)):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
        if i % 16 == 14 and (_beyond(counters, over, radius) == ones).all():
            return np.zeros(shape, np.uint64)
    return ~_beyond(counters, over, radius)


def _beyond(counters: list, over: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the distances above the radius, comparing counters from the top bit down."""
    above, equal = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            above |= equal & counters[k]
            equal = equal & ~counters[k]
    return above


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) that connect all values within ``radius`` of each other; fewer than the values."""
    label, planes = np.arange(len(values)), _planes(values)
    links: list[tuple[int, int]] = []
    step = max(1, min(1024, (1 << 17) // planes.shape[1]))
    for start in range(0, len(values), step):
        near = near_bits(values[start : start + step], planes, radius)
        counts = np.bitwise_count(near).sum(1)
        for i in np.flatnonzero(counts > 1):
            others = np.flatnonzero(np.unpackbits(near[i].view(np.uint8), bitorder="little")[: len(values)])
            roots = np.unique(label[others])
            if len(roots) > 1:
                label[np.isin(label, roots)] = roots[0]
                links += [(roots[0], r) for r in roots[1:]]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _blocks(n: int, radius: int) -> int:
    """How many blocks to cut the bits into: more blocks mean longer agreeing keys, but more copies of each row.

    Any number above the radius finds every link. The key grows until random
    fingerprints rarely share one.
    """
    blocks = radius + 1
    while n >> (64 * (blocks - radius) // blocks) > 512 and blocks < radius + 4:
        blocks += 1
    return blocks


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ``node``s of distinct ``fingerprint``s, enough to connect all within ``radius`` bits."""
    blocks = _blocks(distinct.count(), radius)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = distinct.select("node", "fingerprint", F.posexplode(F.array([F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("cut", "key"))
    crowded = keyed.groupBy("cut", "key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).filter("tiles > 1")
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = (
        keyed.join(crowded, ["cut", "key"], "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("cut", "key", F.least(tile, "other").alias("low"), F.greatest(tile, "other").alias("high"), "node", "fingerprint")
    )
    group = ["cut", "key", "low", "high"]

    def run(batches):
        """Compares runs of whole groups together: small groups share a tile."""
        held, rows = [], 0

        def compare(parts):
            table = pa.Table.from_batches(parts)
            nodes, values = table.column("node").to_numpy(), table.column("fingerprint").to_numpy().view(np.uint64)
            a, b = spanning_links(values, radius)
            return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in group])
            new = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            fresh = not held or any(held[-1].column(c)[-1].as_py() != batch.column(c)[0].as_py() for c in group)
            start = 0
            for stop in [*([0] if fresh else []), *new]:
                if rows + stop - start >= 512:
                    held.append(batch.slice(start, stop - start))
                    yield compare(held)
                    held, rows, start = [], 0, stop
            held.append(batch.slice(start))
            rows += batch.num_rows - start
        if rows:
            yield compare(held)

    node = distinct.schema["node"].dataType
    return (
        dealt.repartition(*group).sortWithinPartitions(*group)
        .mapInArrow(run, StructType([StructField("a", node), StructField("b", node)]))
    )


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` has 16 lower-case hex digits. ``component_id`` is the
    smallest id reachable over fingerprints at most ``radius`` bits apart, the
    row's own id included. Words are lower-cased (A-Z) and parted by ASCII
    white space; a shingle has ``width`` words, a text with fewer is one shingle.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows without an id get a fingerprint but no component and link nothing.
    Repeated rows each appear with the same values. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, width, id_col, text_col).checkpoint()
    distinct = prints.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node")).checkpoint()
    clusters = linked_components(fingerprint_links(distinct, radius))
    named = distinct.join(clusters, "node", "left").select(F.col("fingerprint").alias("print"), F.coalesce("cluster", "node").alias("cluster"))
    return prints.join(named, F.col("fingerprint") == F.col("print"), "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("cluster")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest doc_id, columns unchanged.

    Of rows with the same id one stays. Rows without an id cannot be told
    apart and all stay.
    """
    found = near_duplicates(docs, width, radius)
    kept = found.filter("doc_id = component_id").groupBy(F.col("doc_id").alias("kept_id")).count().checkpoint()

    def rows(condition: str) -> DataFrame:
        ids = kept.filter(condition).select("kept_id")
        return docs.join(ids.hint("shuffle_hash"), docs["doc_id"] == ids["kept_id"], "left_semi")

    parts = [docs.filter(docs["doc_id"].isNull()), rows("count = 1")]
    if not kept.filter("count > 1").isEmpty():
        parts.append(rows("count > 1").dropDuplicates(["doc_id"]))
    return reduce(DataFrame.union, parts)


def fingerprint_components(spark, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: four-word shingles, four bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=4, radius=4)
