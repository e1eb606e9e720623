"""Text quality from a sparse ensemble of rules over text statistics.

Trees are fitted on statistics of labelled texts, and each path from a root to
a node becomes a rule: a conjunction of threshold tests. A lasso logistic
regression then weighs the rules and leaves most at zero. What remains is a
short formula, compiled into one Spark column expression, so scoring needs no
model object.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.llm.tables import labelled_sample
from marquee.llm.text_batches import PUNCTUATION, WHITE_SPACE, Words, bounded, flat_bytes, limit_batches
from marquee.session import checkpoint_root

#: Statistics of a text; shares are of its characters unless the name says otherwise.
STATISTICS = (
    "log_chars", "log_words", "chars_per_word", "upper_share", "digit_share", "punctuation_share", "space_share",
    "other_alphabet_share", "sentence_mark_share", "symbol_share", "distinct_word_share", "top_word_share",
    "line_breaks_per_word", "repeated_line_share",
)

_SENTENCE_MARKS = np.isin(np.arange(256), list(b".,;:!?'\"-()"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_LATER_BYTE = np.isin(np.arange(256), np.arange(128, 192))
_LINE_BREAK = np.isin(np.arange(256), [10])


def _runs(group: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of distinct values, count of the most frequent value) in each of ``n`` groups."""
    distinct, top = np.zeros(n), np.zeros(n)
    if len(values):
        order = np.lexsort((values, group))
        g, v = group[order], values[order]
        start = np.flatnonzero(np.r_[True, (g[1:] != g[:-1]) | (v[1:] != v[:-1])])
        counts = np.diff(np.r_[start, len(g)])
        distinct += np.bincount(g[start], minlength=n)
        np.maximum.at(top, g[start], counts)
    return distinct, top


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; null and empty texts have zeros only."""
    data, offsets = flat_bytes(column)
    n = len(offsets) - 1

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(kind[data], out=total[1:])
        return np.diff(total[offsets]).astype(float)

    def spread(units: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.diff(units.first)
        return sizes.astype(float), *_runs(np.repeat(np.arange(n), sizes), units.hashes(), n)

    later = count(_LATER_BYTE)
    chars = np.diff(offsets) - later
    words, distinct, top = spread(Words(data, offsets))
    lines, distinct_lines, _ = spread(Words(data, offsets, _LINE_BREAK))
    marks, punctuation, spaces = count(_SENTENCE_MARKS), count(PUNCTUATION), count(WHITE_SPACE)
    c, w = np.maximum(chars, 1), np.maximum(words, 1)
    return np.stack([
        np.log1p(chars), np.log1p(words), (chars - spaces) / w, count(_UPPER) / c, count(_DIGIT) / c, (punctuation - spaces) / c,
        spaces / c, later / c, marks / c, (punctuation - spaces - marks) / c, distinct / w, top / w,
        count(_LINE_BREAK) / w, (lines - distinct_lines) / np.maximum(lines, 1),
    ], axis=1)


def with_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, followed by its ``STATISTICS``."""

    def run(batches):
        for batch in bounded(batches, text_col, 1 << 19):
            table = text_statistics(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(pa.array(x) for x in table.T)], [*keep, *STATISTICS])

    limit_batches(docs.sparkSession)
    schema = StructType([*(docs.schema[c] for c in keep), *(StructField(s, DoubleType()) for s in STATISTICS)])
    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(run, schema)


@dataclass(frozen=True)
class Rule:
    """A conjunction of tests (statistic, is_above, threshold) and its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        found = F.lit(True)
        for name, above, threshold in self.tests:
            found = found & ((F.col(name) > threshold) if above else (F.col(name) <= threshold))
        return found


@dataclass(frozen=True)
class RuleEnsemble:
    """``intercept`` and weighted rules; the score is the logistic function of their sum."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(forest) -> list[Rule]:
    """Every path of the forest's trees from the root to any node, without repeats."""
    found: dict[tuple, None] = {}

    def walk(node, tests: tuple) -> None:
        if tests:
            found[tests] = None
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            name, threshold = STATISTICS[split.featureIndex()], split.threshold()
            walk(node.leftChild(), (*tests, (name, False, threshold)))
            walk(node.rightChild(), (*tests, (name, True, threshold)))

    for tree in forest.trees:
        walk(tree._java_obj.rootNode(), ())
    return [Rule(tests) for tests in found]


def fit_rules(labelled: DataFrame, max_rows: int = 40_000, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit on rows of ``STATISTICS`` with a ``label`` of 0 or 1.

    About ``max_rows`` rows are used at most, with both labels among them.
    With no labelled row the score is 0.5 everywhere; with a single class it is
    the smoothed share of that class.
    """
    labelled = labelled.filter("label in (0, 1)").select(*STATISTICS, F.col("label").cast("int").alias("label"))
    counts = {int(r["label"]): r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble(float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))), ())
    labelled, _ = labelled_sample(labelled, counts, max_rows)
    # Trees draw their samples by partition and order, so both follow from the rows: fitting again gives the same model.
    labelled = labelled.repartition(6, *STATISTICS).sortWithinPartitions(*STATISTICS, "label")
    sample = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(labelled).persist()
    forest = RandomForestClassifier(featuresCol="statistics", weightCol="weight", numTrees=trees, maxDepth=depth, seed=7).fit(sample)
    rules = tree_rules(forest)
    if not rules:
        sample.unpersist()
        return RuleEnsemble(float(np.log(counts[1] / counts[0])), ())
    held = sample.select("label", "weight", F.array([rule.holds().cast("double") for rule in rules]).alias("held"))
    held = held.select("label", "weight", array_to_vector("held").alias("rules")).persist()
    lasso = LogisticRegression(featuresCol="rules", weightCol="weight", elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    held.unpersist()
    sample.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(lasso.intercept, tuple(Rule(r.tests, float(w)) for r, w in zip(rules, weights, strict=True) if w))


def fit_on_labels(docs: DataFrame, labels: DataFrame, **options) -> RuleEnsemble:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, label) covers; rows without an id or label are left out."""
    labels = labels.filter("doc_id is not null and label is not null").select("doc_id", "label")
    labelled = with_statistics(docs, ["doc_id"]).join(labels, "doc_id").persist()
    model = fit_rules(labelled, **options)
    labelled.unpersist()
    return model


def keep_good_texts(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, columns unchanged.

    ``labels`` has (doc_id, label). Rows are judged one by one, so repeated
    rows share their fate; null and empty texts are judged by their all-zero
    statistics. With no labels every row is kept.
    """
    model = fit_on_labels(docs, labels)
    # Plain names keep any column of the caller from clashing with a statistic.
    plain = [f"c{i}" for i in range(len(docs.columns))]
    scored = with_statistics(docs.toDF(*plain), plain, plain[docs.columns.index("text")])
    return scored.filter(model.score() >= least).select(*plain).toDF(*docs.columns)


def document_quality(spark, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    A document is held out of the fit if the CRC-32 of its id leaves remainder
    1 when divided by 3. Null and empty texts are scored by their all-zero
    statistics; repeated rows get the same score.
    """
    checkpoint_root(spark)
    statistics = with_statistics(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"]).checkpoint()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_rules(statistics.join(labels, "doc_id").filter(~held_out))
    return statistics.select("doc_id", held_out.alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
