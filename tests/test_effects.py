"""Effects of single factors against Newton's method over the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.plans import modelling
from marquee.plans.catalog import modelling_films
from marquee.plans.effects import factor_effects


def _optimum(rows, names, scales, penalty):
    """(rows where each factor is not 0, odds ratio) of every factor."""
    def factor(row, name):
        if name in scales:
            return row[name] * scales[name]
        column, value = name.split("=", 1)
        return float(value in (row[column].split("|") if column == "genres" else [row[column]]))

    x = np.array([[factor(r, n) for n in names] + [1.0] for r in rows])
    y = np.array([r.revenue > r.budget for r in rows], float)
    ridge, weights = 2 * penalty * np.r_[np.ones(len(names)), 0], np.zeros(len(names) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - y) / len(y) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(ridge), slope)
    return (x[:, :-1] != 0).sum(0), np.exp(weights[:-1])


@pytest.mark.parametrize("level", ["medium", "odd"])
def test_effects_match_newtons_method(spark, request, level):
    films = modelling_films(spark, request.getfixturevalue(level)).persist()
    effects = factor_effects(films).collect()
    scales = {r.feature: r.scale for r in modelling.numeric_quartiles(films).collect()}
    held, odds = _optimum(films.collect(), [r.feature for r in effects], scales, 0.005)
    assert [r.films for r in effects] == held.tolist()
    assert np.allclose([r.odds_ratio for r in effects], odds, rtol=1e-4)
    names = {r.feature for r in modelling.feature_quartiles_from(films).collect()}
    assert names < {r.feature for r in effects}
    films.unpersist()


def test_swapped_equal_and_missing_labels(spark, small):
    films = modelling_films(spark, small).withColumn("revenue", F.when(F.col("revenue") > F.col("budget"), F.col("budget") + 1).otherwise(F.lit(0))).persist()
    odds = {r.feature: r.odds_ratio for r in factor_effects(films).collect()}
    swapped = films.withColumn("revenue", F.when(F.col("revenue") > 0, 0).otherwise(F.col("budget") + 1))
    for r in factor_effects(swapped).collect():
        assert abs(r.odds_ratio * odds[r.feature] - 1) < 1e-3
    for revenue in (F.lit(0), F.col("budget") + 1):
        assert {r.odds_ratio for r in factor_effects(films.withColumn("revenue", revenue)).collect()} == {1.0}
    assert {(r.films, r.odds_ratio) for r in factor_effects(films.limit(0)).collect()} == {(0, 1.0)}
    films.unpersist()
