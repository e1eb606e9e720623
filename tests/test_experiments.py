"""Experiments and feature options: row-count laws, fair use of the past, vocabularies outside the plan."""

from collections import Counter

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from marquee.operators import features
from marquee.operators.features import FeatureColumns, assign_side
from marquee.plans import experiments, modelling
from marquee.plans.catalog import graded_catalog, revenue_bins
from marquee.sources.tables import Sources


def test_backtest_counts_and_baseline(spark, small, scratch):
    graded = graded_catalog(spark, small)
    rows = sorted(experiments.backtest(graded, trees=3, depth=3).collect())
    decades = {}
    for r in graded.select("release_year", "profit_grade").collect():
        decades.setdefault(r.release_year // 10 * 10, Counter())[r.profit_grade] += 1
    order, seen = sorted(decades), Counter()
    assert [r.decade for r in rows] == order[1:]
    for before, row in zip(order[:-1], rows, strict=True):
        seen += decades[before]
        common = min(seen, key=lambda g: (-seen[g], g))
        now = decades[row.decade]
        assert (row.train_rows, row.test_rows) == (seen.total(), now.total())
        assert abs(row.baseline_accuracy - now[common] / now.total()) < 1e-12 and 0 <= row.accuracy <= 1


def test_revenue_intervals(spark, medium, scratch):
    rows = experiments.revenue_interval_experiment(spark, medium, f"{scratch}/accuracy", f"{scratch}/models").collect()
    sides = {r.position: r.side for r in modelling.train_test_assignment(spark, medium).collect()}
    bins = {r.position: (r.movie_id, r.revenue_bin) for r in revenue_bins(spark, medium).collect()}
    test = {p for p, side in sides.items() if side == "test"}
    trained = {bins[p][1] for p in sides.keys() - test}
    for model in ("forest", "one_vs_rest"):
        mine = {r.position: r for r in rows if r.model == model}
        assert mine.keys() == test
        assert all((r.movie_id, r.revenue_bin) == bins[p] and r.predicted_bin in trained for p, r in mine.items())
        accuracy = sum(r.revenue_bin == r.predicted_bin for r in mine.values()) / len(mine)
        assert abs(spark.read.parquet(f"{scratch}/accuracy").filter(F.col("model") == model).first().accuracy - accuracy) < 1e-12
        assert accuracy >= max(Counter(r.revenue_bin for r in mine.values()).values()) / len(mine) - 0.1


def test_the_best_selling_entry_names_the_distributor(spark):
    # Made-up chart entries of two films.
    names = "title string, movie_info string, distributor string, release_date string, international_sales long, domestic_sales long, world_sales long, genre string, running_time string, license string"
    entries = [("A (2001)", " Big ", 5), ("A (2001)", "small", 9), ("A (2001)", "ANOTHER", 9), ("A (2001)", None, 9), ("B (2001)", None, 1), ("C (1999)", "x", 1)]
    chart = spark.createDataFrame([(t, "", d, None, 0, 0, n, None, None, None) for t, d, n in entries], names)
    films = spark.createDataFrame([("1", "A", "2001-01-01", "5"), ("2", "A", "2001-05-01", "5"), ("3", "B", "2001", "5")], "id string, title string, release_date string, revenue string")
    assert dict(experiments.film_distributors(chart, films).collect()) == {1: "another", 3: None}


@pytest.fixture()
def rows(spark):
    """Made-up films: one in fifty has the genre 'rare'."""
    data = [("Drama|rare" if i % 50 == 0 else "Drama|Comedy", None if i % 3 else "x", float(i), None if i % 7 == 0 else i) for i in range(400)]
    return spark.createDataFrame(data, "genres string, studio string, a double, b int")


def test_unscaled_columns_keep_rare_tokens(rows):
    for unscaled, kept in (((), False), (("genres",), True)):
        columns = FeatureColumns(("a", "b"), ("studio",), ("genres",), ("b",), unscaled)
        fitted, layout = features.fit_features(rows, None, columns)
        assert layout.names == ["a", "b", "b=missing", "studio=missing", "studio=x", "genres=Drama", "genres=Comedy", "genres=rare"]
        slots = fitted.transform(features.with_tokens(rows, columns)).select(vector_to_array("features").alias("f"), "genres", "b", "studio").collect()
        rare = [r.f[layout.names.index("genres=rare")] for r in slots if "rare" in r.genres]
        assert len(rare) == 8 and all((x > 0) == kept for x in rare)
        assert len(slots) == 400 and all(len(r.f) == len(layout.names) == len(layout.sources) for r in slots)


def test_plans_do_not_grow_with_the_vocabulary(spark):
    sizes = []
    for tokens in (20, 20_000):
        films = spark.range(1000).select(
            F.col("id").alias("position"), F.col("id").alias("movie_id"), F.lit("E").alias("profit_grade"), F.lit("R").alias("content_rating"),
            F.array_join(F.transform(F.sequence(F.lit(0), F.lit(19)), lambda i: ((F.col("id") * 20 + i) % tokens).cast("string")), "|").alias("genres"),
            *[F.col("id").cast("int").alias(c) for c in features.NUMERIC_FEATURES],
        )
        plans = [f(films)._jdf.queryExecution().optimizedPlan().toString() for f in (modelling.genre_indicators_from, modelling.feature_vectors_from)]
        sizes.append([len(p.splitlines()) for p in plans])
        assert all(len(p) < 200_000 for p in plans)
    assert sizes[0] == sizes[1]


def test_rows_without_a_key_are_split_by_content(spark, odd):
    chart = Sources(spark, odd).chart()
    chart = chart.union(chart.limit(20))
    side = lambda frame: Counter(map(str, assign_side(frame, None).collect()))
    assert side(chart) == side(chart.repartition(7))
    by_row = {}
    for r in assign_side(chart, None).collect():
        by_row.setdefault(str(r[:-1]), set()).add(r.side)
    assert all(len(s) == 1 for s in by_row.values()) and {s for x in by_row.values() for s in x} == {"train", "test"}
    texts = spark.createDataFrame([(str(i) if i % 2 else None, "" if i % 3 else None) for i in range(4000)], "a string, b string").distinct()
    share = assign_side(texts, None).filter("side = 'test'").count() / texts.count()
    assert abs(share - 0.2) < 4 * (0.16 / texts.count()) ** 0.5


def test_every_fold_is_predicted_once_per_setting(spark, small):
    graded = graded_catalog(spark, small)
    rows = experiments.tune_forest(graded, trees=(3, 2), depths=(2, 3)).collect()
    total = graded.count()
    assert len(rows) == 12 and all(r.train_rows + r.test_rows == total for r in rows)
    sizes = {(r.fold, r.test_rows) for r in rows}
    assert len(sizes) == 3 and sum(n for _, n in sizes) == total
    means = Counter()
    for r in rows:
        means[r.trees, r.depth] += r.accuracy or 0
    assert {(r.trees, r.depth) for r in rows if r.chosen} == {min(means, key=lambda s: (-means[s], s))}


def test_tuning_without_rows_or_with_one_grade(spark, small):
    graded = graded_catalog(spark, small)
    assert {(r.test_rows, r.accuracy) for r in experiments.tune_forest(graded.limit(0)).collect()} == {(0, None)}
    rows = experiments.tune_forest(graded.withColumn("profit_grade", F.lit("C"))).collect()
    assert len(rows) == 12 and all(r.accuracy == 1 for r in rows if r.test_rows)
