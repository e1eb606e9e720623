"""Benchmark passages inside training texts, found with spaced seeds.

A seed hashes a few words at fixed distances and ignores the words between
them, so it still matches when an ignored word was replaced. The masks below
are chosen so that every replacement allowed in an item of their length leaves
at least one seed. Seeds of the training texts are joined with those of the
benchmark, and each hit is verified by comparing the words around it position
by position.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. In
scripts without spaces, such as Chinese, each character is a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.llm.text_batches import LOWER, PUNCTUATION, Words, bounded, flat_bytes, limit_batches, mix

#: Offsets of the hashed words of each seed, for 13 words with up to two replacements.
MASKS = ((0, 1, 2, 3, 5, 7, 8), (0, 1, 4, 7, 8, 9, 10), (0, 1, 2, 3, 5, 6, 7))

#: The same for items of 8 and 9 words with one replacement and of 10 to 12 words with two.
SHORT_MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))

#: Words compared at once, and the share of them that must agree.
OVERLAP, AGREEMENT = 13, 0.8

#: Items with fewer words must agree in all of them.
SHORTEST = 8

#: (mask, fewest words, most words) of the items that each kind of seed is for.
_KINDS = (
    *((mask, OVERLAP, np.inf) for mask in MASKS),
    *((mask, SHORTEST, OVERLAP - 1) for mask in SHORT_MASKS),
    *((tuple(range(n)), n, n) for n in range(1, SHORTEST)),
)

_BEFORE = max(int(min(most, OVERLAP)) - 1 - mask[-1] for mask, _, most in _KINDS)

#: Bits of the prefilter. Its size is fixed: a benchmark that fills it costs more hits to join, never a match.
FILTER_BITS = 1 << 22


def _seeds(column: pa.Array, outside: int, kinds=None, chosen=None):
    """(seed, text index, word position, words around it, kind) of every position and mask that ``chosen`` lets pass.

    ``outside`` stands for the words beyond a text's ends. ``kinds`` are the kinds
    of seeds to make; without them each text gets those for its number of words.
    """
    words = Words(*flat_bytes(column), PUNCTUATION, characters=True)
    hashes, sizes = words.hashes(LOWER), np.diff(words.first)
    text = np.repeat(np.arange(len(column)), sizes)
    left = words.first[1:][text] - np.arange(len(hashes))
    found = []
    for number, (mask, fewest, most) in enumerate(_KINDS):
        if kinds is not None and number not in kinds:
            continue
        n = max(0, len(hashes) - mask[-1])
        seed = np.full(n, number + 1, np.uint64)
        for offset in mask:
            seed = (seed * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[offset : offset + n]
        seed = mix(seed)
        fits = left[:n] > mask[-1]
        if kinds is None:
            fits &= (sizes[text[:n]] >= fewest) & (sizes[text[:n]] <= most)
        at = np.flatnonzero(fits & (chosen(seed) if chosen else True))
        found.append((seed[at], at, np.full(len(at), number, np.int32)))
    seed, at, kind = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, t) for t in (np.uint64, np.int64, np.int32))
    place = at[:, None] + np.arange(-_BEFORE, OVERLAP)
    inside = (place >= words.first[text[at]][:, None]) & (place < words.first[text[at] + 1][:, None])
    around = np.where(inside, (hashes[np.clip(place, 0, max(0, len(hashes) - 1))] if len(hashes) else place).astype(np.uint32) | np.uint32(2), np.uint32(outside))
    return seed.view(np.int64), text[at], at - words.first[text[at]], around.astype(np.uint32), sizes, kind


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a two-dimensional array as one binary value."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _benchmark_seeds(benchmark: DataFrame, least_words: int) -> DataFrame:
    def run(batches):
        for batch in bounded(batches, "text"):
            seed, text, _, around, sizes, kind = _seeds(batch.column("text"), outside=1)
            long = sizes[text] >= least_words
            seed, text, around, kind = seed[long], text[long], around[long], kind[long]
            needed = np.where(sizes < SHORTEST, sizes, np.ceil(AGREEMENT * np.minimum(sizes, OVERLAP))).astype(np.int32)[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed), batch.column("item_id").take(pa.array(text)), _binary(around), pa.array(needed), pa.array(kind)],
                ["seed", "item_id", "item_words", "needed", "kind"],
            )

    item = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(run, f"seed long, item_id {item}, item_words binary, needed int, kind int")


def _filter_words(seeds: DataFrame) -> np.ndarray:
    """A bit set of fixed size holding every benchmark seed."""
    slot = F.pmod("seed", F.lit(FILTER_BITS))
    rows = seeds.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(seed, {FILTER_BITS}) & 63 as int))")).alias("bits")).collect()
    words = np.zeros(FILTER_BITS // 64, np.int64)
    for row in rows:
        words[row["at"]] = row["bits"]
    return words.view(np.uint64)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 1) -> DataFrame:
    """(doc_id, item_id, first_word, agreeing_words, hits) of every text and benchmark item that share a passage.

    They do if, at some alignment, at least 80 % of 13 consecutive words agree
    (of all words, for items with 8 to 12). Shorter items must occur word for
    word; an item of one common word is thus found in every text that has it.
    Items of fewer than ``least_words`` words are not looked for.
    ``first_word`` is the position of the first verified hit in the text, and
    ``hits`` counts them; an item that must occur word for word counts once.

    Null and empty texts match nothing; rows without an id are reported under
    a null id; repeated rows and items are reported once. Other columns are
    ignored.
    """
    limit_batches(docs.sparkSession)
    seeds = stored(_benchmark_seeds(benchmark, least_words).distinct(), "benchmark-seeds")
    known = _filter_words(seeds)
    kinds = {r["kind"] for r in seeds.select("kind").distinct().collect()}

    def passes(seed: np.ndarray) -> np.ndarray:
        slot = seed & np.uint64(FILTER_BITS - 1)
        return (known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

    def search(batches):
        for batch in bounded(batches, "text"):
            seed, text, position, around, _, kind = _seeds(batch.column("text"), outside=0, kinds=kinds, chosen=passes)
            # A short item may be a common word: its first place in a text is enough.
            short = np.flatnonzero(kind >= len(MASKS) + len(SHORT_MASKS))
            _, first = np.unique(np.stack([text[short], seed[short]]), axis=1, return_index=True)
            kept = np.sort(np.concatenate([np.setdiff1d(np.arange(len(seed)), short), short[first]]))
            columns = [pa.array(seed[kept]), batch.column("id").take(pa.array(text[kept])), pa.array(position[kept]), _binary(around[kept])]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "id", "position", "words"])

    def verify(batches):
        for batch in batches:
            if batch.num_rows:
                words, item = (flat_bytes(batch.column(c))[0].view(np.uint32).reshape(batch.num_rows, -1) for c in ("words", "item_words"))
                same = np.lib.stride_tricks.sliding_window_view(words == item, OVERLAP, axis=1).sum(2).max(1)
                kept = batch.select(["id", "item_id", "position"]).append_column("agreeing", pa.array(same.astype(np.int32)))
                yield kept.filter(pa.array(same >= batch.column("needed").to_numpy()))

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind, item = chosen.schema["id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    hits = chosen.mapInArrow(search, f"seed long, id {kind}, position long, words binary")
    return (
        hits.join(seeds, "seed").select("id", "item_id", "position", "words", "item_words", "needed")
        .mapInArrow(verify, f"id {kind}, item_id {item}, position long, agreeing int")
        .groupBy(F.col("id").alias(id_col), "item_id")
        .agg(F.min("position").alias("first_word"), F.max("agreeing").alias("agreeing_words"), F.count("*").alias("hits"))
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, columns unchanged.

    Items of fewer than ``least_words`` words, such as the answer "yes", are
    everyday language and cost no text its place.
    Texts are told apart by a hash of their content, so repeated rows and rows
    without an id are judged like all others.
    """
    key = F.xxhash64("text")
    leaked = find_leaks(docs.select(key.alias("leaked"), "text"), benchmark, "leaked", least_words=least_words).select("leaked").distinct()
    return docs.join(leaked.hint("shuffle_hash"), key == leaked["leaked"], "left_anti")


def leaked_documents(spark, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
