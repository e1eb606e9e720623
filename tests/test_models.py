"""Model laws: hold-out quality above chance, complete importances, proper probabilities."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import evaluation
from marquee.plans import modelling


@pytest.fixture(scope="module")
def folder(medium):
    return medium


def test_grade_experiment_beats_the_largest_grade(spark, folder):
    table = modelling.modelling_table(spark, folder)
    test = table.filter(F.col("side") == "test")
    largest = test.groupBy("profit_grade").count().agg(F.max("count")).first()[0] / test.count()
    rows = {r["model"]: r for r in modelling.grade_experiment(spark, folder).collect()}
    assert set(rows) == {"forest", "one_vs_rest"}
    for r in rows.values():
        assert r["train_rows"] + r["test_rows"] == table.count()
        assert r["accuracy"] > largest


def test_importances_cover_every_slot(spark, folder):
    rows = modelling.grade_feature_importance(spark, folder).collect()
    assert abs(sum(r["importance"] for r in rows) - 1) < 1e-6
    assert all(r["importance"] >= 0 for r in rows)
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert len({r["feature"] for r in rows}) == len(rows)


def test_profit_models_rank_above_chance(spark, folder):
    scores = modelling.logistic_profit_model(spark, folder)
    for r in scores.collect():
        assert r["prediction"] == int(r["probability"] > 0.5)
    assert evaluation.roc_area(scores, "profitable", "probability") > 0.5
    rows = {r["model"]: r for r in modelling.profit_experiment(spark, folder).collect()}
    for r in rows.values():
        assert 0 <= r["auc_hard"] <= 1 and r["auc_score"] > 0.5


def test_class_probabilities_sum_to_one(spark, folder):
    probs = modelling.class_probabilities(spark, folder)
    per = probs.groupBy("position").agg(F.count(F.lit(1)).alias("n"), F.sum("probability").alias("s")).collect()
    assert per and all(r["n"] == 5 and abs(r["s"] - 1) < 1e-9 for r in per)


def test_roc_area_matches_pair_counting(spark):
    labels = [1, 1, 1, 0, 0, 1, 0]
    scores = [0.9, 0.8, 0.4, 0.1, 0.6, 0.4, 0.4]
    df = spark.createDataFrame(list(zip(labels, scores)), "y int, s double")
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(evaluation.roc_area(df, "y", "s") - brute) < 1e-12
    hard = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (0, 0), (0, 1)], "y int, p int")
    assert abs(evaluation.balanced_hard_auc(hard, "y", "p") - 7 / 12) < 1e-12


def test_confusion_matrix_agrees_with_accuracy(spark, folder):
    cells = modelling.grade_confusion_matrix(spark, folder).collect()
    total = sum(r["films"] for r in cells)
    right = sum(r["films"] for r in cells if r["profit_grade"] == r["predicted_grade"])
    forest = {r["model"]: r for r in modelling.grade_experiment(spark, folder).collect()}["forest"]
    assert total == forest["test_rows"]
    assert abs(right / total - forest["accuracy"]) < 1e-12


def test_profit_importances_cover_every_slot(spark, folder):
    rows = modelling.profit_feature_importance(spark, folder).collect()
    grade = modelling.grade_feature_importance(spark, folder).collect()
    assert {r["feature"] for r in rows} == {r["feature"] for r in grade}
    assert abs(sum(r["importance"] for r in rows) - 1) < 1e-6
