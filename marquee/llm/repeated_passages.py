"""Passages of words that repeat across documents, located with Aho-Corasick automata.

Recurring passages are confirmed first (see ``anchors``): everything without a
possible partner is left out. The rest is dealt into shards, so that equal
passages meet. Each shard compiles an automaton from its passages, one pattern
per window of words, and streams them all through it. That locates every
occurrence of every window, and all but the first are cut.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.anchors import merged, passages, recurring_runs, spans, with_cuts
from marquee.llm.text_batches import Words, bounded, flat_bytes

#: Words hashed together to find an anchor.
GRAM = 4

#: Rank of rows without an id.
NO_ID = (1 << 63) - 1

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _word_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(*flat_bytes(column))
    return words.hashes(), words.first


def _cut_words(text, start: int | None = None, stop: int | None = None):
    """The words of a text, or some of them joined by a space."""
    return text.encode().split() if start is None else b" ".join(text[start:stop])


def later_windows(passage: list[bytes], rank: np.ndarray, start: np.ndarray, anchor: np.ndarray, window: int):
    """(index, word position) of every window that also starts earlier, by (rank, position).

    Passages must be sorted by (rank, start). Only passages under the same
    anchor can share a window.
    """
    seen: dict[bytes, int] = {}
    again, fresh = [], []
    for i, text in enumerate(passage):
        j = seen.setdefault(text, i)
        if j == i:
            fresh.append(i)
        elif rank[j] != rank[i] or start[j] != start[i]:
            again.append(i)
    copies = [(i, start[i] + np.arange(passage[i].count(b" ") + 2 - window)) for i in again]

    # A passage alone under its anchor has no partner but its copies.
    fresh = np.array(fresh, np.int64)
    _, group, sizes = np.unique(anchor[fresh], return_inverse=True, return_counts=True)
    fresh = fresh[sizes[group] > 1]
    number: dict[bytes, int] = {}
    texts = [tuple(number.setdefault(w, len(number)) for w in passage[i].split(b" ")) for i in fresh]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    patterns = 0
    for words in texts:
        for at in range(len(words) - window + 1):
            automaton.add_word(words[at : at + window], patterns)
            patterns += 1
    hits = []
    if patterns:
        automaton.make_automaton()
        hits = [(pattern, i, end) for i, words in zip(fresh.tolist(), texts, strict=True) for end, pattern in automaton.iter(words)]
    pattern, index, end = np.array(hits, np.int64).reshape(-1, 3).T
    place = start[index] + end - window + 1
    order = np.lexsort((place, rank[index], pattern))
    pattern, index, place = pattern[order], index[order], place[order]
    new = np.r_[True, pattern[1:] != pattern[:-1]][: len(pattern)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (rank[index] != rank[index[first]]) | (place != place[first])
    return (
        np.concatenate([np.full(len(p), i) for i, p in copies] + [index[later]]).astype(np.int64),
        np.concatenate([p for _, p in copies] + [place[later]]).astype(np.int64),
    )


def repeated_stretches(docs: DataFrame, window: int) -> DataFrame:
    """(key, start, stop): words of ``docs`` (key, rank, text) covered by windows that also start earlier."""
    runs = recurring_runs(docs, _word_symbols, window, GRAM)

    def locate(table: pa.Table) -> pa.Table:
        table = table.sort_by([("rank", "ascending"), ("start", "ascending")])
        rank, start, anchor, key = (table.column(c).to_numpy() for c in ("rank", "start", "anchor", "key"))
        index, place = later_windows(table.column("passage").to_pylist(), rank, start, anchor, window)
        order = np.lexsort((place, key[index]))
        found = spans(place[order], key[index][order], window)
        return pa.table(dict(zip(("key", "start", "stop"), found, strict=True)))

    met = passages(docs, runs, _cut_words, window).select("shard", "anchor", "key", "rank", "start", "passage")
    located = met.groupBy("shard").applyInArrow(locate, "key long, start long, stop long")
    copies = runs.select("key", F.explode("runs").alias("run")).filter("run.copies = 0").selectExpr("key", "run.start", f"run.start + run.count + {window - 1} as stop")
    return located.unionByName(copies)


def ranked_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Adds key (equal for equal rows) and rank (the id; rows without one come last)."""
    rank = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    return docs.select(F.xxhash64(id_col, text_col).alias("key"), rank.alias("rank"), F.col(text_col).alias("text"))


def cut_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row: its words without the repeated ones, joined by a space.

    A word goes if a window of ``window`` consecutive words covers it whose
    words also start earlier: in a document with a smaller id, or earlier in
    the same one. Words are parted by ASCII white space and compared unchanged.

    Null and empty texts have no words. Rows without an id come after all
    others. Rows with equal ids count as one place, so repeated rows do not
    remove each other. Other columns are ignored.
    """
    ranked = ranked_texts(docs, id_col, text_col)
    whole = with_cuts(ranked, repeated_stretches(ranked, window))

    def cut(batches):
        for batch in bounded(batches, "text", 4 << 20):
            sizes, removed, kept = [], [], []
            for text, cuts in zip(batch.column("text"), batch.column("cuts"), strict=True):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if cuts.is_valid:
                    starts, stops = merged(cuts.values.field("start").to_numpy(), cuts.values.field("stop").to_numpy())
                    for a, b in zip(starts[::-1].tolist(), stops[::-1].tolist(), strict=True):
                        del words[a:b]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rank"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["rank", "n_words", "n_removed", "kept"],
            )

    out = whole.mapInArrow(cut, "rank long, n_words long, n_removed long, kept string")
    return out.select(F.when(F.col("rank") < NO_ID, F.col("rank")).alias(id_col), "n_words", "n_removed", "kept")


def _without(text: str, cuts: pa.StructScalar) -> str:
    """The text without the words of ``cuts`` and the white space after them."""
    raw = text.encode()
    starts = [m.start() for m in WORD.finditer(raw)] + [len(raw)]
    for a, b in reversed(list(zip(*(x.tolist() for x in merged(cuts.values.field("start").to_numpy(), cuts.values.field("stop").to_numpy())), strict=True))):
        raw = raw[: starts[a]] + raw[starts[b] :]
    return raw.decode()


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from their texts, columns and spacing unchanged.

    Cuts follow ``cut_repeats``. Documents of which no word is left are dropped;
    texts without a repeated passage, empty and null ones included, stay as they are.
    """
    plain = [f"c{i}" for i in range(len(docs.columns))]
    text = plain[docs.columns.index("text")]
    renamed = docs.toDF(*plain)
    keyed = renamed.withColumn("key", F.xxhash64(plain[docs.columns.index("doc_id")], text))
    whole = with_cuts(keyed, repeated_stretches(ranked_texts(docs, "doc_id", "text"), window)).select(*plain, "cuts")

    def cut(batches):
        for batch in bounded(batches, text, 4 << 20):
            texts = [_without(t.as_py(), c) if c.is_valid else t.as_py() for t, c in zip(batch.column(text), batch.column("cuts"), strict=True)]
            left = [not c.is_valid or bool(t.strip()) for t, c in zip(texts, batch.column("cuts"), strict=True)]
            batch = batch.set_column(batch.schema.get_field_index(text), text, pa.array(texts, pa.string()))
            yield batch.select(plain).filter(pa.array(left))

    return whole.mapInArrow(cut, renamed.schema).toDF(*docs.columns)


def repeated_words_removed(spark, folder: str) -> DataFrame:
    """Words kept of every document once passages of 20 words that occur earlier are cut, as a digest."""
    kept = cut_repeats(spark.read.parquet(f"{folder}/documents.parquet"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
