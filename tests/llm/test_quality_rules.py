"""Text statistics against plain counting, rules against plain evaluation, and held-out accuracy."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from marquee.llm.quality_rules import STATISTICS, Rule, RuleEnsemble, document_quality, fit_rules, keep_good_texts, text_statistics, tree_rules


def test_statistics_match_plain_counting():
    texts = ["Aa bb, aa\naa\nAa bb, aa\n", None, "", "   ", "ÄÖ 12 |%%", "one two two three\n" * 50]
    table = text_statistics(pa.array(texts))
    for text, row in zip(texts, table, strict=True):
        got, text = dict(zip(STATISTICS, row, strict=True)), text or ""
        words, lines = text.split(), [x for x in text.split("\n") if x]
        n, w = max(len(text), 1), max(len(words), 1)
        assert got["log_chars"] == pytest.approx(math.log1p(len(text)))
        assert got["log_words"] == pytest.approx(math.log1p(len(words)))
        assert got["upper_share"] == pytest.approx(sum("A" <= c <= "Z" for c in text) / n)
        assert got["digit_share"] == pytest.approx(sum(c.isdigit() for c in text) / n)
        assert got["distinct_word_share"] == pytest.approx(len(set(words)) / w)
        assert got["top_word_share"] == pytest.approx(max([0, *(words.count(x) for x in words)]) / w)
        assert got["repeated_line_share"] == pytest.approx((len(lines) - len(set(lines))) / max(len(lines), 1))


def test_rules_compile_to_columns(spark):
    model = RuleEnsemble(0.5, (Rule((("digit_share", True, 0.2), ("log_chars", False, 3.0)), -2.0), Rule((("log_chars", True, 1.0),), 1.0)))
    rows = spark.createDataFrame([(0.3, 2.0), (0.1, 2.0), (0.3, 0.5)], "digit_share double, log_chars double")
    scores = [r[0] for r in rows.select(model.score()).collect()]
    assert scores == pytest.approx([1 / (1 + math.exp(-x)) for x in (-0.5, 1.5, -1.5)])


def test_held_out_accuracy(spark, medium):
    scored = document_quality(spark, medium)
    assert scored.count() == spark.read.parquet(f"{medium}/documents.parquet").count()
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    judged = scored.filter("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in judged) >= 0.9 * len(judged)


def test_filter_keeps_columns_and_odd_rows(spark):
    # Made-up texts: sentences count as good, runs of symbols as bad.
    good, bad = "The quick brown fox jumps over the lazy dog. " * 3, "%%% ### $$$ &&& *** " * 8
    rows = [(i, good if i % 2 else bad, i) for i in range(60)] + [(None, good, 0), (70, None, 0), (71, "", 0), (72, good, 0), (72, good, 0), (73, good * 5000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, log_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (70, None)], "doc_id long, label int")
    kept = keep_good_texts(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert set(range(1, 60, 2)) <= set(ids) and not set(range(0, 60, 2)) & set(ids) and ids.count(72) == 2
    assert keep_good_texts(docs, labels.limit(0)).count() == len(rows)
    assert keep_good_texts(docs.limit(0), labels).count() == 0


def test_many_repeated_labelled_rows(spark):
    # Two texts repeat far beyond the bound; the rarer one is bad.
    rows = [(*([0.1] * len(STATISTICS)), 1)] * 9000 + [(*([0.7] * len(STATISTICS)), 0)] * 600
    frame = spark.createDataFrame(rows, ", ".join(f"{s} double" for s in STATISTICS) + ", label int")
    for bound in (1200, 100_000):
        model = fit_rules(frame, max_rows=bound)
        scores = {r[0]: r[1] for r in frame.select("label", model.score()).distinct().collect()}
        assert scores[1] > 0.9 and scores[0] < 0.3


def test_paths_of_trees_are_rules(spark):
    rng = random.Random(2)
    rows = [tuple(rng.random() for _ in STATISTICS) for _ in range(400)]
    labels = [int(r[0] > 0.5 and r[3] < 0.6) for r in rows]
    frame = spark.createDataFrame([(*r, y) for r, y in zip(rows, labels, strict=True)], ", ".join(f"{s} double" for s in STATISTICS) + ", label int")
    data = VectorAssembler(inputCols=list(STATISTICS), outputCol="f").transform(frame)
    forest = RandomForestClassifier(featuresCol="f", numTrees=3, maxDepth=3, seed=1).fit(data)
    rules = tree_rules(forest)
    assert len({r.tests for r in rules}) == len(rules)
    # Each row passes one node of every level of a tree: its leaves' rules hold for exactly one path a tree.
    longest = [r for r in rules if not any(r.tests == other.tests[:-1] for other in rules)]
    holds = data.select([r.holds().cast("int").alias(f"r{i}") for i, r in enumerate(longest)]).collect()
    assert all(1 <= sum(row) <= 3 for row in holds) and max(map(sum, holds)) == 3
