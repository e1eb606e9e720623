"""Byte-level BPE through a table of distinct words.

A text is split into words, and since merges never cross words, each distinct
word has to be encoded only once. Spark counts the words of all texts and
encodes the most frequent ones into a table of fixed size that every task
gets; a task adds each other word it meets the first time it sees it. The ids
then take the place of their words. Decoding replaces each id by its piece.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.tables import most_frequent, stored
from marquee.llm.text_batches import Pieces, bounded, limit_batches

#: Unicode white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: How byte-level BPE splits a text into words; ``_`` stands for white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^_\p{L}\p{N}]+|[_]+(?![^_])|[_]+".replace("_", _SPACE)

#: Distinct words encoded for all tasks together, and the most that a task keeps besides.
COMMON_WORDS, TASK_WORDS = 1 << 17, 1 << 16


class ByteBpe:
    """Encodes plain text with a byte-level BPE vocabulary whose ids follow the order of its merges."""

    def __init__(self, vocabulary: str):
        special = set(special_tokens(vocabulary).values())
        ranks = {piece: i for i, piece in enumerate(id_pieces(vocabulary)) if i not in special}
        self.fast = tiktoken.Encoding("words", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary = vocabulary

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, in which names of special tokens mean nothing."""
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        except ValueError:
            # A million spaces in a row are too much for the fast encoder.
            plain = Tokenizer.from_str(self.vocabulary)
            plain.no_truncation()
            plain.no_padding()
            plain.encode_special_tokens = True
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.int32)


class Splitter:
    """Splits texts into words; special tokens are words of their own."""

    def __init__(self, special: dict[str, int]):
        self.special = special and regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.find = regex.compile(WORD).findall

    def words(self, text: str) -> list[str]:
        if not self.special or not self.special.search(text):
            return self.find(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.find(part))]


class WordTable(dict):
    """Maps words to their ids as little-endian 32-bit bytes; encodes a missing word when it is first asked for."""

    def __init__(self, encoder: ByteBpe, known: dict[str, bytes]):
        super().__init__(known)
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encoder.encode(word).tobytes()
        return ids


def special_tokens(vocabulary: str) -> dict[str, int]:
    """The special tokens of a tokenizer file and their ids."""
    return {x["content"]: x["id"] for x in json.loads(vocabulary)["added_tokens"]}


def common_words(docs: DataFrame, vocabulary: str, text_col: str = "text") -> dict[str, bytes]:
    """The most frequent words of all texts with their ids, ``COMMON_WORDS`` at most, and the special tokens."""
    special = special_tokens(vocabulary)

    def count(batches):
        split, seen = Splitter(special), Counter()

        def rows():
            words, counts = list(seen), list(seen.values())
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

        for batch in bounded(batches, text_col):
            for text in batch.column(text_col):
                if text.is_valid:
                    seen.update(split.words(text.as_py()))
            if len(seen) > COMMON_WORDS:
                yield rows()
        yield rows()

    def encode(batches):
        encoder = ByteBpe(vocabulary)
        for batch in batches:
            ids = [encoder.encode(w).tobytes() for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.binary())], ["word", "ids"])

    counts = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # A word that occurs once gains nothing from a common table.
    common = most_frequent(stored(counts.filter("n > 1"), "word-counts"), COMMON_WORDS)
    found = {r["word"]: bytes(r["ids"]) for r in common.select("word").mapInArrow(encode, "word string, ids binary").collect()}
    return found | {token: np.int32(i).tobytes() for token, i in special.items()}


def _encoded(batches, vocabulary: str, common: dict[str, bytes]):
    """(id, ids) of batches of (id, text)."""
    split, encoder = Splitter(special_tokens(vocabulary)), ByteBpe(vocabulary)
    table = WordTable(encoder, common)
    for batch in bounded(batches, "text"):
        found = [b"".join(map(table.__getitem__, split.words(x.as_py() or ""))) for x in batch.column("text")]
        offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])
        if len(table) > len(common) + TASK_WORDS:
            table = WordTable(encoder, common)


def _decoded(batches, vocabulary: str):
    """The batches with the text of their column ``ids``."""
    pieces = Pieces(id_pieces(vocabulary))
    for batch in batches:
        texts = []
        for ids in batch.column("ids"):
            spelled = pieces.spell(ids.values.to_numpy())[0] if ids.is_valid else b""
            texts.append(bytes(spelled).decode(errors="replace"))
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen, f"id {chosen.schema['id'].dataType.simpleString()}, ids array<int>"


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every row: the token ids of its whole text, without added special tokens.

    ``vocabulary`` is the content of a byte-level BPE tokenizer file with ids in
    the order of its merges. Null and empty texts have no ids. Repeated rows and
    rows without an id are encoded like all others; other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    common = docs.sparkSession.sparkContext.broadcast(common_words(docs, vocabulary, text_col))
    chosen, schema = _texts(docs, id_col, text_col)
    return chosen.mapInArrow(lambda batches: _encoded(batches, vocabulary, common.value), schema).withColumnRenamed("id", id_col)


def id_pieces(vocabulary: str) -> list[bytes]:
    """The bytes of every token id."""
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and all others as characters from 256 up.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    parsed = json.loads(vocabulary)
    pieces = {i: bytes(byte_of[c] for c in token) for token, i in parsed["model"]["vocab"].items() if all(c in byte_of for c in token)}
    pieces |= {x["id"]: x["content"].encode() for x in parsed["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds a column ``decoded`` with the text of the column ``ids``, special tokens included.

    A null list decodes to an empty text. Ids cut inside a character decode to
    the replacement character, like any bytes that are not UTF-8.
    """
    return encoded.mapInArrow(lambda batches: _decoded(batches, vocabulary), encoded.withColumn("decoded", F.lit("")).schema)


def vocabulary_text(path: str | None = None) -> str:
    """The content of a tokenizer file on the machine that plans the job, by default the 50k vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_and_back(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) of every row, as ``encode`` and ``decode`` give them, in one pass."""
    limit_batches(docs.sparkSession)
    common = docs.sparkSession.sparkContext.broadcast(common_words(docs, vocabulary, text_col))
    chosen, schema = _texts(docs, id_col, text_col)
    both = chosen.mapInArrow(lambda batches: _decoded(_encoded(batches, vocabulary, common.value), vocabulary), schema + ", decoded string")
    return both.withColumnRenamed("id", id_col)


def token_digests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    both = encode_and_back(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_text(path))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
