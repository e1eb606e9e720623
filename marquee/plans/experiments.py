"""Experiments beside the plain hold-out test: revenue intervals, training on the past alone, and the choice of forest settings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from marquee.functions import text
from marquee.functions.bins import equal_width_bin
from marquee.operators import evaluation, features
from marquee.operators.features import FeatureColumns
from marquee.plans.catalog import extended_rows, graded_catalog
from marquee.plans.chart import matched_chart
from marquee.plans.modelling import GRADES, SEED, TEST_FRACTION, forest_grade, grade_predictions, one_vs_rest_grade, prepare, save
from marquee.session import scratch_path
from marquee.sources.tables import Sources

#: What the proposal expects to drive revenue.
REVENUE_FEATURES = FeatureColumns(
    numeric=(
        "runtime", "release_year", "release_month", "budget", "cast_count", "crew_count", "first_cast_gender", "second_cast_gender",
        "vote_average", "imdb_score", "cast_total_facebook_likes", "movie_facebook_likes",
    ),
    categories=("distributor", "content_rating"),
    lists=("genres",),
    nullable=("runtime", "movie_facebook_likes"),
)


def film_distributors(chart: DataFrame, movies: DataFrame) -> DataFrame:
    """(movie_id, distributor) of films in the chart: that of the entry with the highest sales, ties by name."""
    key = F.lower(text.strip_edges("distributor"))
    best = F.min(F.struct((-F.col("world_sales")).alias("sales"), key.isNull().alias("unknown"), key.alias("distributor")))
    found = matched_chart(chart, movies).filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(best.alias("best"))
    return found.select("movie_id", "best.distributor")


def revenue_table(spark: SparkSession, folder: str, start: int = 81_000_000, width: int = 200_000_000, bins: int = 10) -> DataFrame:
    """Graded rows with the features of ``REVENUE_FEATURES``, the revenue interval and the train/test side."""
    src = Sources(spark, folder)
    rows = extended_rows(spark, folder).join(film_distributors(src.chart(), src.movies()), "movie_id", "left")
    rows = rows.withColumn("revenue_bin", equal_width_bin(F.col("revenue"), start, width, bins))
    return features.assign_side(rows, "movie_id", SEED, TEST_FRACTION)


def revenue_interval_experiment(spark: SparkSession, folder: str, output_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Held-out revenue intervals predicted by a forest and by one-vs-rest logistic regression.

    The fitted stages, both models and a table of their accuracies are saved.
    """
    table = revenue_table(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    prepared = prepare(table, "revenue_bin", REVENUE_FEATURES)
    root = model_path or scratch_path(spark, "revenue-interval-experiment")
    parts, accuracies = [], []
    for name, fit in (("forest", forest_grade), ("one_vs_rest", one_vs_rest_grade)):
        fitted = fit(table, prepared=prepared)
        save(fitted, f"{root}/{name}")
        predicted = grade_predictions(fitted, fitted.test).select(
            "position", "movie_id", "revenue_bin", F.lit(name).alias("model"), F.col("predicted_grade").cast("int").alias("predicted_bin")
        )
        accuracies.append((name, evaluation.accuracy(predicted, label="revenue_bin", prediction="predicted_bin")))
        parts.append(predicted)
    spark.createDataFrame(accuracies, "model string, accuracy double").write.parquet(output_path or f"{root}/accuracy")
    return parts[0].union(parts[1])


def backtest(graded: DataFrame, trees: int = 100, depth: int = 10, at_once: int = 4) -> DataFrame:
    """Per decade but the first: how well a forest trained on all earlier decades grades its films.

    Feature stages and forest are fitted anew for every decade; ``at_once``
    decades are worked on side by side.
    """
    spark = graded.sparkSession
    rows = graded.withColumn("decade", (F.floor(F.col("release_year") / 10) * 10).cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    counts: dict[int, dict[str, int]] = {}
    for r in rows.groupBy("decade", "profit_grade").count().collect():
        counts.setdefault(r["decade"], {})[r["profit_grade"]] = r["count"]
    seen: dict[str, int] = {}
    todo = []
    for decade, grades in sorted(counts.items()):
        if seen:
            common = min(seen, key=lambda grade: (-seen[grade], grade))
            todo.append((decade, sum(seen.values()), sum(grades.values()), grades.get(common, 0) / sum(grades.values()), len(seen)))
        seen = {grade: seen.get(grade, 0) + grades.get(grade, 0) for grade in seen | grades}

    def measured(decade: int, train_rows: int, test_rows: int, baseline: float, grades: int) -> tuple:
        if grades == 1:
            # There is nothing to fit: the only grade seen is the prediction.
            return decade, train_rows, test_rows, baseline, baseline
        side = F.when(F.col("decade") < decade, "train").when(F.col("decade") == decade, "test")
        fitted = forest_grade(rows.withColumn("side", side), trees, depth)
        accuracy = evaluation.accuracy(grade_predictions(fitted, fitted.test), label="profit_grade", prediction="predicted_grade")
        return decade, train_rows, test_rows, accuracy, baseline

    with ThreadPoolExecutor(at_once) as pool:
        results = list(pool.map(lambda x: measured(*x), todo))
    rows.unpersist()
    return spark.createDataFrame(results, "decade int, train_rows bigint, test_rows bigint, accuracy double, baseline_accuracy double")


def decade_backtest(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The grade forest tested as it would be used: on the decade after those it learned from. The results are written too."""
    results = backtest(graded_catalog(spark, folder))
    results.write.parquet(output_path or scratch_path(spark, "decade-backtest"))
    return results


def tune_forest(graded: DataFrame, trees: tuple[int, ...] = (20, 100), depths: tuple[int, ...] = (5, 10), folds: int = 3) -> DataFrame:
    """Accuracy of the grade forest per setting and fold; ``chosen`` marks the setting with the best mean.

    A hash deals the films into folds. Each fold is predicted by forests fitted on
    the others, and their feature stages are fitted once for all settings. Folds
    are worked on side by side. A fold without rows has no accuracy.
    """
    spark = graded.sparkSession
    fold = (F.floor(features.seeded_unit(SEED, "movie_id") * folds) + 1).cast("int")
    rows = graded.withColumn("fold", fold)
    counts = {(r["fold"], r["profit_grade"]): r["count"] for r in rows.groupBy("fold", "profit_grade").count().collect()}
    settings = [(t, d) for t in sorted(trees) for d in sorted(depths)]

    def measured(held: int) -> list[tuple]:
        train = {g: sum(n for (f, grade), n in counts.items() if f != held and grade == g) for g in GRADES}
        test = {g: counts.get((held, g), 0) for g in GRADES}
        sizes = (held, sum(train.values()), sum(test.values()))
        seen = [g for g in GRADES if train[g]]
        if len(seen) < 2 or not sizes[2]:
            # There is nothing to fit or to predict: the only grade seen is the prediction.
            accuracy = sum(test[g] for g in seen) / sizes[2] if sizes[2] else None
            return [(*s, *sizes, accuracy) for s in settings]
        prepared = prepare(rows.withColumn("side", F.when(F.col("fold") == held, "test").otherwise("train")), "profit_grade")
        found = []
        for t, d in settings:
            fitted = forest_grade(prepared.table, t, d, prepared)
            found.append((t, d, *sizes, evaluation.accuracy(grade_predictions(fitted, fitted.test), label="profit_grade", prediction="predicted_grade")))
        prepared.release()
        return found

    with ThreadPoolExecutor(folds) as pool:
        results = [r for found in pool.map(measured, range(1, folds + 1)) for r in found]
    total = {s: sum(r[5] or 0.0 for r in results if r[:2] == s) for s in settings}
    best = min(settings, key=lambda s: (-total[s], s))
    return spark.createDataFrame(
        [(*r, r[:2] == best) for r in results], "trees int, depth int, fold int, train_rows bigint, test_rows bigint, accuracy double, chosen boolean"
    )


def forest_tuning(spark: SparkSession, folder: str, output_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """The grade forest's number of trees and depth chosen by cross-validation.

    The chosen setting is fitted on all rows and saved, and so is the table of results.
    """
    graded = graded_catalog(spark, folder)
    results = tune_forest(graded)
    root = scratch_path(spark, "forest-tuning")
    results.write.parquet(output_path or f"{root}/results")
    best = results.filter("chosen").first()
    if graded.select("profit_grade").distinct().count() > 1:
        save(forest_grade(graded.withColumn("side", F.lit("train")), best["trees"], best["depth"]), model_path or f"{root}/model")
    return results
