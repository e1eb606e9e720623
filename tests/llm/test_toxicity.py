"""Disguised words are restored, and scores hold on documents the model has not seen."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import toxicity
from marquee.llm.tables import labelled_sample
from marquee.llm.toxicity import _CLASS, DISGUISED, LOOK_ALIKES, LanguageModel, Terms, ToxicityModel, document_toxicity, drawn_texts


def model_of(text):
    counts = np.zeros(1 << 18)
    c = _CLASS[np.frombuffer(text.encode(), np.uint8)]
    np.add.at(counts, (c[:-2] << 12) | (c[1:-1] << 6) | c[2:], 1)
    return LanguageModel(counts)


@pytest.fixture(scope="module")
def language():
    return model_of("  you are an idiot and a clown said the little old lady at the station in 2024  " * 50)


# Disguises of a mild insult, made up for the test.
@pytest.mark.parametrize("text", ["1d10t", "id!ot", "i.d.i.o.t", "idiiiot", "1-D-1-0-T!", "you i d i o t there", "IDIOT,", "(idi0t)"])
def test_disguised_words_are_restored(language, text):
    assert b"idiot" in Terms(language).of(text)


# Spaced-out and stretched insults, made up for the test.
@pytest.mark.parametrize("text", ["said a c l o w n", "c  l  o  w  n", "c\u00a0l o w n c l 0 w n", "c l o w n s a i d", "cl" + "o" * 70 + "wn", "c\tl\n0 w n !"])
def test_spaces_part_letters_or_words(language, text):
    assert b"clown" in Terms(language).of(text)


def test_long_words_are_decoded_whole(language):
    assert language.restore(b"st4t10n-" * 40 + b"1d10t").replace(b"-", b"") == b"station" * 40 + b"idiot"
    assert len(language.restore(b"lady" * 5_000)) == 20_000


def test_plain_text_stays(language):
    assert {b"2024", b"station", b"lady"} <= Terms(language).of("2024 station lady")
    assert Terms(language).of(None) == Terms(language).of(" ,. ") == set()


def test_best_path_matches_all_readings(language):
    """Without repeats and separators the lattice is a product of readings."""
    def value(text, word):
        c = [0, 0, *(int(_CLASS[x]) for x in text), 0]
        return sum(language.log[(c[i] * 64 + c[i + 1]) * 64 + c[i + 2]] for i in range(len(c) - 2)) + DISGUISED * sum(a != b for a, b in zip(text, word, strict=True))

    for word in (b"c10wn", b"0ld", b"5t4t10n", b"l1ttle"[:3]):
        options = [[x, *LOOK_ALIKES.get(bytes([x]), b"")] for x in word]
        assert value(language.restore(word), word) == pytest.approx(max(value(bytes(t), word) for t in itertools.product(*options)))


def test_held_out_accuracy(spark, medium):
    scored = document_toxicity(spark, medium)
    assert scored.count() == spark.read.parquet(f"{medium}/documents.parquet").count()
    rows = scored.filter("held_out").join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").select("toxic", "score").collect()
    toxic, clean = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    assert np.mean([(a > b) + (a == b) / 2 for a in toxic for b in clean]) > 0.85


def test_odd_rows(spark):
    # Made-up texts.
    rows = [(i, "you idiot " * 3 if i % 2 else "good day to you", i % 2) for i in range(40)] + [(None, "1d10t", None), (50, None, 1), (51, "", 0), (52, "good day to you " * 30_000, 0), (0, "good day to you", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").selectExpr("*", "1 as total", "2 as score")
    scores = {r.doc_id: r.score for r in ToxicityModel(docs, docs).score(docs, ["doc_id"]).collect()}
    assert len(scores) == 44 and scores[None] > 0.5 and scores[None] > scores[51] > scores[0] and scores[1] > 0.5 > scores[0]
    assert {r.score for r in ToxicityModel(docs, docs.limit(0)).score(docs, ["doc_id"]).collect()} == {0.5}
    assert ToxicityModel(docs.limit(0), docs.limit(0)).score(docs.limit(0), ["doc_id"]).collect() == []


def test_many_repeated_labelled_rows(spark):
    # Made-up texts: two of them repeat far beyond the bound.
    rows = [("you idiot", 1)] * 1500 + [("good day to you", 0)] * 6000
    docs = spark.createDataFrame(rows, "text string, label int")
    for bound in (300, 20_000):
        scores = {r.label: r.score for r in ToxicityModel(docs, docs, max_rows=bound).score(docs, ["label"]).distinct().collect()}
        assert scores[1] > 0.5 > scores[0]


def test_the_sample_is_bounded_and_holds_both_labels(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") % 5000 == 0, 1).otherwise(0).alias("label"), F.lit("same").alias("text"))
    drawn, shares = labelled_sample(rows, {0: 49_990, 1: 10}, 5000)
    counts = dict(drawn.groupBy("label").count().collect())
    assert counts[1] == 10 and 4600 < counts[0] < 5400 and shares[1] == 1
    assert abs(drawn.filter("label = 1").first().weight - 0.1) < 1e-9


def test_only_drawn_texts_are_fetched(spark):
    # Made-up texts: id 1 has two texts, one of them twice.
    marked = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, None), (3, "c")], "doc_id long, text string").withColumn("mark", F.xxhash64("text"))
    drawn = marked.filter("doc_id < 3").select("doc_id", "mark", F.lit(1).alias("label"))
    got = drawn_texts(marked, drawn)
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == [(1, "a"), (1, "b"), (1, "b"), (2, "")]


def test_labelled_rows_are_drawn_without_texts(spark, small, monkeypatch):
    columns = []
    monkeypatch.setattr(toxicity, "labelled_sample", lambda rows, *a: columns.append(rows.columns) or labelled_sample(rows, *a))
    document_toxicity(spark, small)
    assert columns == [["doc_id", "mark", "label"]]
