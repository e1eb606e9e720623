"""Anchors: a way to bring equal passages together without comparing every position.

The anchor of a window of consecutive symbols is the short gram inside it with
the smallest hash. Equal windows have equal anchors at equal places, so two
occurrences of a passage always meet under the anchors of its windows, and a
window whose anchor occurs nowhere else is unique. Neighbouring windows mostly
share their anchor; such a run of windows is handled as one.

A short gram can be frequent in very many different surroundings. So windows
meet under a wider key: the anchor with the symbols before it or, where the
window holds fewer of these, with those after it. One of the two always lies
within the window, and it is about half as long as the window.

The search for recurring windows has two steps. First only the runs' places
and content hashes are grouped by anchor, which drops everything unique. Then
the texts hand out just the passages under recurring anchors. Of equal runs only
the first has to meet others, so a passage that a third of all texts share is
handed out once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text_batches import bounded, content_hashes, limit_batches, mix
from marquee.session import checkpoint_root, shuffle_partitions


def anchor_runs(symbols: np.ndarray, first: np.ndarray, window: int, gram: int, widened: bool = True) -> tuple[np.ndarray, ...]:
    """(text, start, count, anchor, content) of each run of windows of one text that share their anchor, widened to one side.

    ``symbols`` are 64-bit values, ``first[i]:first[i + 1]`` those of text i.
    ``start`` is the run's first window within the text, ``count`` its number of
    windows and ``content`` a hash of all its symbols. ``gram`` is a power of two.
    """
    texts = np.flatnonzero(np.diff(first) >= window)
    if not len(texts):
        return (np.zeros(0, np.int64),) * 5
    grams, factor, width = symbols, 0xD6E8FEB86659FD93, 1
    while width < gram:
        grams = grams[:-width] * np.uint64(factor) + grams[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    grams = mix(grams)
    # The upper half ranks the grams, the lower half says where they are: the minimum is the leftmost of the smallest.
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, width = window - gram + 1, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if span > width:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    place = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    counts = np.diff(first)[texts] - window + 1
    at = np.repeat(first[texts] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
    text = np.repeat(texts, counts)
    # The anchor is widened by half of what else the window holds.
    width = (window - gram) // 2 if widened else 0
    place = place[at]
    wide = place - np.where(place - at >= width, width, 0)
    begin = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (wide[1:] != wide[:-1]) | (text[1:] != text[:-1])])
    count, text, start = np.diff(np.r_[begin, len(at)]), text[begin], at[begin]
    wide = wide[begin]
    content, anchor = np.split(content_hashes(symbols, np.r_[start, wide], np.r_[start + count + window - 1, wide + width + gram]), 2)
    return text, start - first[text], count, anchor.view(np.int64), content


def recurring_runs(docs: DataFrame, symbols_of, window: int, gram: int, batch_bytes: int = 4 << 20, widened: bool = True) -> DataFrame:
    """(key, runs) of the texts of ``docs`` (key, rank, text) that hold windows which may occur elsewhere.

    ``symbols_of`` turns an Arrow column of texts into the arguments of
    ``anchor_runs``. A run has ``anchor``, ``start``, ``count`` and ``copies``:
    0 if an equal run comes first by (rank, start), 2 if it is that first one, 1
    if it has no copy. Copies are set apart within each batch before the shuffle
    and across batches after it.
    """
    checkpoint_root(docs.sparkSession)
    limit_batches(docs.sparkSession)

    def run(batches):
        for batch in bounded(batches, "text", batch_bytes):
            text, start, count, anchor, content = anchor_runs(*symbols_of(batch.column("text")), window, gram, widened)
            rank, key = batch.column("rank").to_numpy()[text], batch.column("key").to_numpy()[text]
            # Rows with the same id are one place: its runs count once.
            order = np.lexsort((start, rank, content))
            place = np.stack([content, rank, start])[:, order]
            order = order[np.r_[True, (place[:, 1:] != place[:, :-1]).any(0)][: len(order)]]
            start, count, anchor, content, rank, key = (x[order] for x in (start, count, anchor, content, rank, key))
            new = np.r_[True, content[1:] != content[:-1]][: len(content)]
            copies = np.where(new, np.where(np.r_[new[1:], True][: len(new)], 1, 2), 0)
            # Later copies need no partner: spread them instead of crowding their anchor.
            spread = mix(key.view(np.uint64) ^ mix(start.astype(np.uint64))).view(np.int64)
            anchor = np.where(copies == 0, spread, anchor)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (anchor, content.view(np.int64), key, rank, start * 4096 + count, copies.astype(np.int32)))],
                ["anchor", "content", "key", "rank", "place", "copies"],
            )

    runs = docs.select("key", "rank", "text").mapInArrow(run, "anchor long, content long, key long, rank long, place long, copies int")
    met = runs.withColumn("met", F.count("*").over(Window.partitionBy("anchor"))).filter("met > 1 or copies <> 1")
    # Equal runs have equal anchors, so they are together already.
    equal = Window.partitionBy("anchor", "content").orderBy("rank", "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("rank", "place")
    met = met.withColumns({"first": F.first(place).over(equal), "last": F.last(place).over(equal)}).withColumn(
        "copies", F.when((F.col("copies") == 0) | (place != F.col("first")), 0).when(F.col("first") != F.col("last"), 2).otherwise(F.col("copies"))
    )
    run = F.struct("anchor", F.expr("place div 4096").alias("start"), F.expr("place % 4096").alias("count"), "copies")
    return met.groupBy("key").agg(F.collect_list(run).alias("runs")).checkpoint()


def passages(docs: DataFrame, runs: DataFrame, cut, window: int, per_shard: int = 20_000) -> DataFrame:
    """(shard, anchor, key, rank, start, count, copies, passage) of every recurring run but later copies.

    ``cut(text, start, stop)`` returns the symbols from ``start`` to ``stop`` as
    bytes, where ``text`` is what ``cut(text)`` made of the whole text. Runs with
    the same anchor share a shard of about ``per_shard`` runs.
    """
    total = runs.select(F.sum(F.size("runs"))).first()[0] or 0
    shards = max(shuffle_partitions(runs.sparkSession), total // per_shard)

    def run(batches):
        for batch in bounded(batches, "text", 4 << 20):
            lists = batch.column("runs")
            found = lists.flatten()
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
            start, count, copies = (found.field(x).to_numpy() for x in ("start", "count", "copies"))
            kept = np.flatnonzero(copies)
            texts, last, pieces = batch.column("text"), -1, []
            for i, a, n in zip(owner[kept].tolist(), start[kept].tolist(), count[kept].tolist(), strict=True):
                if i != last:
                    last, whole = i, cut(texts[i].as_py())
                pieces.append(cut(whole, a, a + n + window - 1))
            anchor, owner, kept = found.field("anchor").to_numpy()[kept], pa.array(owner[kept]), pa.array(kept)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor % shards), pa.array(anchor), batch.column("key").take(owner), batch.column("rank").take(owner),
                 *(found.field(x).take(kept) for x in ("start", "count", "copies")), pa.array(pieces, pa.binary())],
                ["shard", "anchor", "key", "rank", "start", "count", "copies", "passage"],
            )

    joined = docs.join(runs.hint("shuffle_hash"), "key").select("key", "rank", "text", "runs")
    return joined.mapInArrow(run, "shard long, anchor long, key long, rank long, start long, count long, copies int, passage binary")


def spans(at: np.ndarray, group: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, start, stop) of the stretches that the windows starting at ``at`` cover; sorted input, consecutive starts are joined."""
    if not len(at):
        return group, at, at
    new = np.r_[True, (group[1:] != group[:-1]) | (at[1:] > at[:-1] + 1)]
    return group[new], at[new], at[np.r_[new[1:], True]] + window


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching stretches joined, in order."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[new[1:], True]]


def with_cuts(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``docs`` with a column ``cuts``: the (start, stop) stretches found for the row's key, or null."""
    lists = cuts.groupBy(F.col("key").alias("_cut_key")).agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    return docs.join(lists.hint("shuffle_hash"), F.col("key") == F.col("_cut_key"), "left").drop("_cut_key")
