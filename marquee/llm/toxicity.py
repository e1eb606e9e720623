"""Toxicity of texts whose insults may be disguised.

Writers disguise words by look-alike characters (``1d10t``), by separators
(``i.d.i.o.t``, ``i d i o t``) and by repetition (``idiiiot``). This is treated as a
noisy channel: each observed character opens a few readings, and Viterbi
decoding picks the word that a character language model, counted over all
texts, finds most likely. A space between single characters may part letters or
words; decoding settles which. The restored words are then scored with term weights
learned from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import labelled_sample, stored
from marquee.llm.text_batches import bounded, flat_bytes, limit_batches

#: Letters that each look-alike character may stand for.
LOOK_ALIKES = {
    b"0": b"o", b"1": b"il", b"3": b"e", b"4": b"a", b"5": b"s", b"6": b"g", b"7": b"t", b"8": b"b", b"9": b"g",
    b"@": b"a", b"$": b"s", b"!": b"i", b"|": b"il", b"+": b"t",
}

#: Log probabilities of the channel: a letter written as a look-alike, repeated once more, or followed by a separator.
DISGUISED, REPEATED, SEPARATED = -1.0, -1.5, -0.5

#: Characters fall into 64 classes: 0 for anything between words, then letters, digits and 27 classes of other bytes.
_CLASS = np.array([
    b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else b - 21 if 48 <= b <= 57 else 37 + b % 27 if b >= 128 else 0 for b in range(256)
], np.int64)

_EDGES = b".,;:!?\"'()[]{}<>%#&*-_~/\\|+=^`"
_DISGUISE = re.compile(rb"[0-9@$!|+]|[._*\- ]|(.)\1\1")

#: Three or more single characters in a row, with any white space between them.
_CHARACTER = rb"(?:[!-~]|[\xc2-\xf4][\x80-\xbf]{1,3})"
_SPELLED = re.compile(rb"(?<!\S)" + _CHARACTER + rb"(?:\s+" + _CHARACTER + rb"){2,}(?!\S)")

#: More than three of a kind say no more than three.
_REPEATS = re.compile(rb"(.)\1{3,}")

#: Lengths of word beginnings that count as terms: they cover inflected forms.
_STEMS = (4, 5, 6)


class LanguageModel:
    """Log probabilities of a character class given the two before it."""

    def __init__(self, counts: np.ndarray):
        triples = counts.reshape(64, 64, 64) + 0.0
        pairs = triples.sum(0)
        unigram = (pairs.sum(0) + 1) / (pairs.sum() + 64)
        after = (pairs + 10 * unigram) / (pairs.sum(1, keepdims=True) + 10)
        self.log = np.log((triples + 10 * after[None]) / (triples.sum(2, keepdims=True) + 10)).ravel().tolist()

    def restore(self, word: bytes) -> bytes:
        """The most likely word behind ``word``: the best path through its lattice of readings.

        A space in ``word`` is read as a separator between letters or as the end of a word.
        """
        paths = {(0, 0): (0.0, b"")}
        before, settled = b"", []
        for i in range(len(word)):
            if i % 64 == 63:
                # What all paths share is settled: they stay short, so the time grows with the length only.
                settled.append(commonprefix([text for _, text in paths.values()])[:-1])
                paths = {state: (score, text[len(settled[-1]) :]) for state, (score, text) in paths.items()}
            seen = word[i : i + 1]
            readings = [(seen, 0.0)] + [(x.to_bytes(), DISGUISED) for x in LOOK_ALIKES.get(seen, b"")]
            following: dict[tuple[int, int], tuple[float, bytes]] = {}
            for (a, b), (score, text) in paths.items():
                if seen == before:
                    steps = [((a, b), score + REPEATED, text)]
                elif seen in b"._*- " and text:
                    steps = [((a, b), score + SEPARATED, text)]
                else:
                    steps = []
                for letter, cost in readings:
                    c = int(_CLASS[letter[0]])
                    steps.append(((b, c), score + cost + self.log[(a * 64 + b) * 64 + c], text + letter))
                for state, total, path in steps:
                    if state not in following or following[state][0] < total:
                        following[state] = (total, path)
            paths, before = following, seen
        return b"".join(settled) + max((score + self.log[(a * 64 + b) * 64], text) for (a, b), (score, text) in paths.items())[1]


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each triple of character classes occurs in all texts; 64^3 numbers at any size."""

    def count(batches):
        total = np.zeros(1 << 18, np.int64)
        for batch in bounded(batches, "text"):
            data, _ = flat_bytes(pa.array([x + " " if x else " " for x in batch.column("text").to_pylist()]))
            c = _CLASS[data]
            total += np.bincount((c[:-2] << 12) | (c[1:-1] << 6) | c[2:], minlength=1 << 18)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["triple", "n"])

    counts = np.zeros(1 << 18)
    for row in docs.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] = row["n"]
    return counts


class Terms(dict):
    """The terms of each word: the word as restored, and its beginnings. Words are restored when first asked for.

    A run of single characters with spaces between them counts as one word here and may hold several.
    """

    LIMIT = 300_000

    def __init__(self, model: LanguageModel, weights: dict[bytes, float] | None = None):
        super().__init__()
        self.model, self.weights = model, weights

    def __missing__(self, word: bytes):
        plain = word.strip(_EDGES + b" ")
        if _DISGUISE.search(plain) and not plain.replace(b" ", b"").isdigit():
            plain = self.model.restore(_REPEATS.sub(rb"\1\1\1", plain))
        terms = tuple(t for x in plain.split(b" ") if x for t in (x, *(x[:n] + b"*" for n in _STEMS if len(x) >= n)))
        if self.weights is not None:
            terms = tuple(t for t in terms if t in self.weights)
        if len(self) > self.LIMIT:
            self.clear()
        self[word] = terms
        return terms

    def of(self, text: str | None) -> set[bytes]:
        """All terms of a text."""
        raw = (text or "").encode().lower()
        words = set(raw.split())
        words.update(b" ".join(m[0].split()) for m in _SPELLED.finditer(raw))
        return set().union(*map(self.__getitem__, words))


class ToxicityModel:
    """Weights of at most ``max_terms`` terms, and a logistic curve over what a text's terms add up to."""

    SUMS = ("total", "highest", "lowest")

    def __init__(self, docs: DataFrame, labelled: DataFrame, max_rows: int = 20_000, max_terms: int = 1 << 14, with_text: Callable[[DataFrame], DataFrame] | None = None):
        """Count characters over ``docs`` (text); learn from ``labelled`` (text, label), about ``max_rows`` rows at most.

        ``with_text`` may add the texts to the rows drawn, so that ``labelled`` needs none and the others are never shuffled.
        """
        limit_batches(docs.sparkSession)
        self.language = LanguageModel(character_counts(docs))
        labelled = labelled.filter("label in (0, 1)").select(*(["text"] if with_text is None else [c for c in labelled.columns if c != "label"]), F.col("label").cast("int").alias("label"))
        counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
        clean, toxic = counts.get(0, 0), counts.get(1, 0)
        self.weights: dict[bytes, float] = {}
        self.curve, self.intercept = (0.0, 0.0, 0.0), float(np.log((toxic + 1) / (clean + 1)) if clean + toxic else 0.0)
        if not clean or not toxic:
            return
        sample, share = labelled_sample(labelled, counts, max_rows)
        if with_text is not None:
            sample = stored(with_text(sample).select("text", "label", "weight"), "labelled-texts")
        language = self.language

        def terms(batches):
            table = Terms(language)
            for batch in bounded(batches, "text", 1 << 19):
                found = [(t, y) for x, y in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True) for t in table.of(x)]
                yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.binary()), pa.array([y for _, y in found], pa.int32())], ["term", "label"])

        with_term = sample.mapInArrow(terms, "term binary, label int").groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        weight = F.log((F.col("toxic") + 0.1) / (share[1] * toxic + 1)) - F.log((F.col("clean") + 0.1) / (share[0] * clean + 1))
        # Evidence grows with the number of texts; rare terms say little.
        evidence = F.abs(weight) * F.sqrt(F.col("toxic") + F.col("clean"))
        chosen = with_term.filter("toxic + clean >= 3").select("term", weight.alias("weight"), evidence.alias("evidence")).filter("abs(weight) > 1.5")
        self.weights = {bytes(r["term"]): r["weight"] for r in chosen.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()}
        sums = VectorAssembler(inputCols=list(self.SUMS), outputCol="sums").transform(self.sums(sample, ["label", "weight"])).persist()
        fitted = LogisticRegression(featuresCol="sums", labelCol="label", weightCol="weight", regParam=0.001, maxIter=50).fit(sums)
        self.curve, self.intercept = tuple(fitted.coefficients.toArray().tolist()), float(fitted.intercept)
        sums.unpersist()

    def sums(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` of every row, with total, highest and lowest weight of its text's terms."""
        language, weights = self.language, self.weights

        def run(batches):
            table = Terms(language, weights)
            for batch in bounded(batches, "text"):
                found = [[weights[t] for t in table.of(x)] or [0.0] for x in batch.column("text").to_pylist()]
                columns = [pa.array([float(f(x)) for x in found]) for f in (sum, max, min)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns], [*keep, *ToxicityModel.SUMS])

        kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
        return docs.select(*keep, "text").mapInArrow(run, f"{kinds}, total double, highest double, lowest double")

    def score(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` of every row and its ``score`` from 0 to 1."""
        total = F.lit(self.intercept)
        for name, weight in zip(self.SUMS, self.curve, strict=True):
            total = total + weight * F.col(name)
        return self.sums(docs, keep).select(*keep, (1 / (1 + F.exp(-total))).alias("score"))


def drawn_texts(marked: DataFrame, drawn: DataFrame) -> DataFrame:
    """``drawn`` rows with their ``text`` from ``marked``; both have doc_id and mark. A row drawn twice stays twice, whatever copies there are.

    The drawn keys are few, so they are sent to the texts.
    """
    keys = drawn.select("doc_id", "mark").distinct()
    texts = marked.join(F.broadcast(keys), ["doc_id", "mark"], "left_semi").groupBy("doc_id", "mark").agg(F.first("text").alias("text"))
    return drawn.join(texts, ["doc_id", "mark"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    A document is held out of the fit if the CRC-32 of its id is divisible by
    5. Null and empty texts score as texts without any known term; repeated
    rows score alike. Texts of any length count as a whole, and other columns
    are ignored.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    # Rows are drawn by id and hash of the text; only the texts drawn are fetched.
    marked = docs.withColumn("mark", F.xxhash64("text"))
    learned = marked.filter(~held_out).join(labels.filter("id is not null and label is not null"), F.col("doc_id") == F.col("id")).select("doc_id", "mark", "label")
    scored = ToxicityModel(docs, learned, with_text=lambda drawn: drawn_texts(marked, drawn)).score(docs, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
