"""Aligning the tokens that two tokenizers make of the same text.

Tokens are stretches of bytes. Wherever a token of A and a token of B end at
the same byte, the two are linked and the text is cut, and the tokens between
two cuts form a group. The cuts are found by merging both lists of token ends.
All documents of a batch are merged in lockstep: one pair of state vectors
holds their pointers into A and B, every step moves each pointer whose token
ends first, and documents that are through leave the vectors. Long documents
take part as several stretches, since a merge can start at any byte.

How often a pair of ids is linked anywhere says how well the ids correspond,
and these counts are looked up for every document in turn.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marquee.llm.tables import most_frequent, stored
from marquee.llm.text_batches import Pieces, bounded, limit_batches
from marquee.llm.word_bpe import ByteBpe, id_pieces, vocabulary_text

#: Bytes of a document that one entry of the state vectors covers.
STRETCH = 2048

#: Pairs of ids whose counts every task gets; all others are joined.
COMMON_PAIRS = 1 << 18


def model_pieces(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentencepiece model."""
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]


class BothTokenizers:
    """Encodes texts with a byte-level BPE vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a = ByteBpe(vocabulary)
        self.b = SentencePieceProcessor(model_proto=model)
        self.pieces = Pieces(id_pieces(vocabulary)), Pieces(model_pieces(self.b))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text in A and in B; it starts with the space that B adds."""
        return self.a.encode(text), np.array(self.b.encode(text[1:]), np.int32)


def common_ends(a: np.ndarray, b: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both hold, in order.

    Both are strictly ascending. The values in (start, stop] of each pair are
    merged at the same time as those of all other pairs.
    """
    i, j = np.searchsorted(a, starts, "right"), np.searchsorted(b, starts, "right")
    i_stop, j_stop = np.searchsorted(a, stops, "right"), np.searchsorted(b, stops, "right")
    found = [(i[:0], j[:0])]
    while True:
        open_ = (i < i_stop) & (j < j_stop)
        if not open_.all():
            i, j, i_stop, j_stop = i[open_], j[open_], i_stop[open_], j_stop[open_]
        if not len(i):
            break
        x, y = a[i], b[j]
        same = x == y
        found.append((i[same], j[same]))
        i, j = i + (x <= y), j + (y <= x)
    i, j = (np.concatenate(x) for x in zip(*found, strict=True))
    return np.sort(i), np.sort(j)


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)


def aligned_batches(batches, vocabulary: str, model: bytes):
    """The rows of ``align`` for batches of (id, text)."""
    both = BothTokenizers(vocabulary, model)
    a_pieces, b_pieces = both.pieces
    width = len(b_pieces.size)
    # Each id in decimal, followed by one of four separators.
    names = Pieces([b"%d%s" % (i, s) for i in range(max(len(a_pieces.size), width)) for s in (b",", b"|", b";", b"")])
    for batch in bounded(batches, "text"):
        rows = batch.num_rows
        texts = [" " + t if t else "" for t in batch.column("text").to_pylist()]
        encoded = []
        for row, text in enumerate(texts):
            ids = both.encode(text) if text else ()
            if not all(p.spell(x)[0].tobytes() == text.encode() for p, x in zip(both.pieces, ids)):
                texts[row], ids = "", ()
            encoded.append(ids or (np.zeros(0, np.int32),) * 2)
        n_a, n_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
        a, b = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(a_pieces.size[a]), np.cumsum(b_pieces.size[b])
        ends = np.append(0, np.cumsum([len(t.encode()) for t in texts]))
        starts = np.concatenate([np.arange(x, y, STRETCH) for x, y in zip(ends, ends[1:])])
        i, j = common_ends(a_ends, b_ends, starts, np.append(starts[1:], ends[-1]))

        row = np.searchsorted(np.cumsum(n_a), i, "right")
        n_groups = np.bincount(row, minlength=rows)
        # Every group puts its A tokens before its B tokens: each token moves back by those of the other side before it.
        a_code, b_code = a.astype(np.int64) * 4, b.astype(np.int64) * 4
        a_code[i] += 1
        b_code[j] += 2
        b_code[np.cumsum(n_b)[n_b > 0] - 1] += 1
        code = np.empty(len(a) + len(b), np.int64)
        code[np.arange(len(a)) + np.append(0, j + 1)[np.searchsorted(i, np.arange(len(a)))]] = a_code
        code[np.arange(len(b)) + (i + 1)[np.searchsorted(j, np.arange(len(b)))]] = b_code
        spelled, stops = names.spell(code)
        stops = np.append(0, stops)[np.append(0, np.cumsum(n_a + n_b))].astype(np.int32)
        groups = pa.StringArray.from_buffers(rows, pa.py_buffer(stops), pa.py_buffer(spelled))

        pair, times = np.unique(row << 40 | a[i].astype(np.int64) * width + b[j], return_counts=True)
        ids = pair & ((1 << 40) - 1)
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (ids // width, ids % width, times)], ["a", "b", "times"])
        columns = [batch.column("id"), *map(pa.array, (n_a, n_b, n_groups)), groups, _lists(links, np.bincount(pair >> 40, minlength=rows))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "groups", "links"])


def align(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links) of every row.

    ``vocabulary`` is the content of a byte-level BPE tokenizer file (A), with
    ids in the order of its merges, and ``model`` that of a sentencepiece model (B) which puts a space before the
    text; A encodes the text with that space too. Names of special tokens in a
    text are plain text. ``groups`` lists the ids of each group, as in
    ``a1,a2|b1;a3|b2,b3``, and ``links`` the linked pairs of ids and how many
    times each occurs. Every cut makes one link.

    Null and empty texts have no tokens, nor have texts that the tokens of
    either side do not spell out byte for byte. Repeated rows and rows without
    an id are treated like all others; other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {chosen.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,times:int>>"
    return chosen.mapInArrow(lambda batches: aligned_batches(batches, vocabulary, model), schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): how often two ids are linked in all texts, and whether no other A id is linked to b more often."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def with_counts(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best``, the number of links to the best id, and ``count_sum``, the sum of their pairs' counts.

    The most frequent pairs reach every task in a table of at most
    ``COMMON_PAIRS`` rows; links of all other pairs are joined with their counts.
    """
    spark = aligned.sparkSession
    aligned = aligned.withColumn("row_key", F.monotonically_increasing_id())
    aligned = stored(aligned, "aligned-tokens")
    pairs = stored(pair_counts(aligned), "linked-pairs")
    common = most_frequent(pairs, COMMON_PAIRS).select(F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b")).alias("pair"), "n", "best").toArrow()
    common = common.sort_by("pair") if common.num_rows else pa.table({"pair": [-1], "n": [0], "best": [False]})
    table = spark.sparkContext.broadcast([common.column(c).to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches):
        known, n, best = table.value
        for batch in batches:
            links = batch.column("links")
            a, b, times = (x.to_numpy() for x in links.flatten().flatten())
            row = np.repeat(np.arange(batch.num_rows), links.value_lengths().to_numpy())
            pair = a.astype(np.int64) << 32 | b
            at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
            hit = known[at] == pair
            total = lambda x: pa.array(np.bincount(row[hit], x[hit], batch.num_rows).astype(np.int64))
            rest = _lists(links.flatten().filter(pa.array(~hit)), np.bincount(row[~hit], minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), total(times * best[at]), total(times * n[at]), rest], ["row_key", "n_best", "count_sum", "rest"])

    schema = "row_key long, n_best long, count_sum long, rest array<struct<a:int,b:int,times:int>>"
    found = stored(aligned.select("row_key", "links").mapInArrow(look_up, schema), "link-counts")
    rest = found.select("row_key", F.inline("rest")).join(pairs, ["a", "b"])
    joined = rest.select("row_key", F.when(F.col("best"), F.col("times")).otherwise(0).cast("long").alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = found.select("row_key", "n_best", "count_sum").union(joined).groupBy("row_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(sums, "row_key").drop("row_key")


def alignment_digests(spark: SparkSession, folder: str, vocabulary_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = align(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_text(vocabulary_path), model)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest.alias("groups_sha256"), "links")
    return with_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
