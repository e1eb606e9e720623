"""Byte strings that occur more than once, from merged Burrows-Wheeler transforms.

Texts are first reduced to passages that may recur (see ``anchors``) and dealt
into shards, so that equal strings meet. The transforms of a shard's passages
are merged by refining their interleave: it begins with one passage after the
other, and each round moves every suffix to the place of the one that is a
character longer, in the order of that character. After round h the suffixes
stand in the order of their first h characters, and the boundaries between
unequal ones are known, which gives the common prefixes without ever comparing
or sorting whole suffixes. A suffix that has become unique leaves, because all
longer ones are unique too. What is left once the strings are long enough are the repeated intervals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.anchors import merged, passages, recurring_runs, spans, with_cuts
from marquee.llm.repeated_passages import NO_ID, ranked_texts
from marquee.llm.text_batches import bounded, flat_bytes

#: Bytes hashed together to find an anchor.
GRAM = 32

#: Suffixes refined together.
PART = 1 << 16


def _byte_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(column)
    return data.astype(np.uint64) + np.uint64(1), offsets


def _cut_bytes(text, start: int | None = None, stop: int | None = None) -> bytes:
    return text.encode() if start is None else text[start:stop]


def repeated_intervals(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, position) of every string of ``length`` bytes that starts at two places or more."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
    begins = np.r_[0, np.cumsum(sizes)]
    # Texts are kept one byte apart, so that each has a place for its empty suffix.
    gap = np.arange(len(texts))
    spaced = np.zeros(len(data) + len(texts), np.uint8)
    spaced[np.arange(begins[-1]) + np.repeat(gap, sizes)] = data[:-1]
    first = np.zeros(len(spaced), bool)
    first[begins[:-1] + gap] = True

    # Two characters a round halve the rounds: entry i holds characters i and i + 1.
    pairs = (spaced.astype(np.uint16) << 8) | np.r_[spaced[1:], np.uint8(0)]
    second = first | np.r_[False, first[:-1]]

    def refine(suffix: np.ndarray, block: np.ndarray, step: int = 2) -> tuple[np.ndarray, np.ndarray]:
        """One round; blocks are numbered in order and hold suffixes with equal beginnings."""
        longer = ~(first if step == 1 else second)[suffix]
        suffix, block = suffix[longer] - step, block[longer]
        before = (spaced if step == 1 else pairs)[suffix]
        order = np.argsort(before, kind="stable")
        suffix, block, before = suffix[order], block[order], before[order]
        begin = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (block[1:] != block[:-1])][: len(suffix)])
        counts = np.diff(np.r_[begin, len(suffix)])
        suffix = suffix[np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        return suffix, np.repeat(np.arange(len(counts), dtype=np.int32), counts)

    suffix = np.arange(begins[-1] + len(texts), dtype=np.int32)
    block = np.zeros(len(suffix), np.int32)
    suffix, block = refine(suffix, block, 2 - length % 2)
    # Blocks never meet again, so they go on in parts that fit into the processor's cache.
    ends = np.flatnonzero(np.r_[block[1:] != block[:-1], True][: len(block)]) + 1
    cuts = np.unique(ends[np.searchsorted(ends, np.arange(PART, len(suffix) + PART, PART).clip(max=len(suffix)))]) if len(ends) else []
    found = []
    for part in zip(np.split(suffix, cuts), np.split(block, cuts), strict=True):
        for _ in range((length - 1) // 2):
            if not len(part[0]):
                break
            part = refine(*part)
        found.append(part[0])
    suffix = np.concatenate(found)
    suffix = np.sort(suffix).astype(np.int64)
    text = np.searchsorted(begins[:-1] + gap, suffix, side="right") - 1
    return text, suffix - (begins[:-1] + gap)[text]


def repeated_places(passage: list[bytes], copies: np.ndarray, anchor: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(passage index, position) of every string of ``length`` bytes that also starts elsewhere.

    ``copies`` is 2 for passages known to have an equal one elsewhere. Only
    passages under the same anchor can share a string.
    """
    seen: dict[bytes, int] = {}
    same = np.array([seen.setdefault(text, i) for i, text in enumerate(passage)], np.int64)
    whole = (np.bincount(same, minlength=len(passage))[same] > 1) | (copies > 1)
    distinct = np.unique(same)
    _, group, sizes = np.unique(anchor[distinct], return_inverse=True, return_counts=True)
    mixed = distinct[sizes[group] > 1]
    index, place = repeated_intervals([passage[i] for i in mixed], length) if len(mixed) else (np.zeros(0, np.int64),) * 2
    index = mixed[index]
    partly = ~whole[index]
    every = [(i, len(passage[i]) - length + 1) for i in np.flatnonzero(whole).tolist()]
    return (
        np.concatenate([np.repeat([i for i, _ in every], [n for _, n in every]), index[partly]]).astype(np.int64),
        np.concatenate([*(np.arange(n) for _, n in every), place[partly]]).astype(np.int64),
    )


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(key, start, stop): bytes of ``docs`` (key, rank, text) covered by strings that also start elsewhere."""
    runs = recurring_runs(docs, _byte_symbols, length, GRAM, batch_bytes=1 << 20, widened=False)

    def locate(table: pa.Table) -> pa.Table:
        rank, start, copies, anchor, key = (table.column(c).to_numpy() for c in ("rank", "start", "copies", "anchor", "key"))
        # Rows with the same id are one place.
        _, one = np.unique(np.stack([rank, start, key]), axis=1, return_index=True)
        texts = table.column("passage").take(pa.array(one)).to_pylist()
        index, place = repeated_places(texts, copies[one], anchor[one], length)
        key, place = key[one][index], start[one][index] + place
        order = np.lexsort((place, key))
        return pa.table(dict(zip(("key", "start", "stop"), spans(place[order], key[order], length), strict=True)))

    met = passages(docs, runs, _cut_bytes, length, per_shard=6000).select("shard", "anchor", "key", "rank", "start", "copies", "passage")
    located = met.groupBy("shard").applyInArrow(locate, "key long, start long, stop long")
    copies = runs.select("key", F.explode("runs").alias("run")).filter("run.copies = 0").selectExpr("key", "run.start", f"run.start + run.count + {length - 1} as stop")
    return located.unionByName(copies)


def cut_repeated_bytes(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept) of every row: the UTF-8 bytes of its text outside of repeated strings.

    A byte goes if a string of ``length`` bytes covers it that also starts
    anywhere else, in the same document or another. ``n_spans`` counts the
    stretches cut. ``kept`` may break characters, so it is binary.

    Null and empty texts have no bytes. Rows with equal ids, or without one,
    count as one place where their texts agree, so repeated rows do not remove
    each other. Other columns are ignored.
    """
    ranked = ranked_texts(docs, id_col, text_col)
    whole = with_cuts(ranked, repeated_stretches(ranked, length))

    def cut(batches):
        for batch in bounded(batches, "text", 4 << 20):
            sizes, removed, kept = [], [], []
            for text, cuts in zip(batch.column("text"), batch.column("cuts"), strict=True):
                raw = (text.as_py() or "").encode()
                sizes.append(len(raw))
                starts, stops = merged(cuts.values.field("start").to_numpy(), cuts.values.field("stop").to_numpy()) if cuts.is_valid else ((), ())
                removed.append(len(starts))
                kept.append(b"".join(raw[a:b] for a, b in zip([0, *stops], [*starts, len(raw)], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rank"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["rank", "n_bytes", "n_spans", "kept"],
            )

    out = whole.mapInArrow(cut, "rank long, n_bytes long, n_spans long, kept binary")
    return out.select(F.when(F.col("rank") < NO_ID, F.col("rank")).alias(id_col), "n_bytes", "n_spans", "kept")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left of every document once strings of 200 bytes that occur elsewhere are cut, as a digest."""
    kept = cut_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"), length=200)
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
