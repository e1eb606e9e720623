"""Jobs that write tables or models: what they leave behind is what the plain jobs return."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from marquee.operators import evaluation
from marquee.plans import catalog, modelling, quality
from marquee.sources import schemas
from marquee.sources.tables import Sources, table_path


def _rows(frame) -> list[str]:
    return sorted(map(str, frame.collect()))


def test_validation_report_is_written(spark, odd, scratch):
    quality.run_source_validation_report(spark, odd, f"{scratch}/report")
    rows = {(r.table_name, r.rule): (r.bad_rows, r.total_rows) for r in spark.read.parquet(f"{scratch}/report").collect()}
    credits = Counter(map(str, Sources(spark, odd).credits().collect()))
    assert len(rows) == 10
    assert rows["credits", "repeated_row"] == (sum(credits.values()) - len(credits), sum(credits.values()))


def test_validation_report_of_empty_tables(spark, scratch):
    for name, schema in (("movies", schemas.MOVIES_TEXT), ("credits", schemas.CREDITS_TEXT), ("movie_metadata", schemas.METADATA_TEXT)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert {(r.bad_rows, r.total_rows) for r in quality.source_validation_report(spark, scratch).collect()} == {(0, 0)}


def test_unreleased_films_are_scored_with_a_kept_model(spark, medium, scratch):
    first = modelling.score_new_movies(spark, medium, f"{scratch}/model", f"{scratch}/scores").collect()
    status = {int(r.id): r.status for r in Sources(spark, medium).movies().collect()}
    films = catalog.graded_catalog(spark, medium).select("movie_id", "movie_imdb_link").collect()
    assert Counter((r.movie_id, r.movie_imdb_link) for r in first) == Counter(tuple(r) for r in films if status[r.movie_id] != "Released")
    assert first and all(r.predicted_grade in modelling.GRADES for r in first)
    assert sorted(first) == sorted(modelling.score_new_movies(spark, medium, f"{scratch}/model").collect())
    assert sorted(first) == sorted(spark.read.parquet(f"{scratch}/scores").collect())


def test_model_jobs_agree_with_the_comparison(spark, medium):
    figures = {(r.task, r.model, r.metric): r.value for r in modelling.compare_models(spark, medium).collect()}
    assert len(figures) == 6
    for name, job in (("forest", modelling.forest_grade_model), ("one_vs_rest", modelling.logistic_grade_model)):
        rows = job(spark, medium).collect()
        assert abs(sum(r.profit_grade == r.predicted_grade for r in rows) / len(rows) - figures["grade", name, "accuracy"]) < 1e-12
    scores = modelling.forest_profit_model(spark, medium)
    assert abs(evaluation.roc_area(scores, "profitable", "probability") - figures["profitable", "forest", "auc_score"]) < 1e-12
    assert all(r.prediction == int(r.probability > 0.5) for r in scores.collect())


def test_grades_without_training_rows_can_be_scored(spark, medium):
    table = modelling.modelling_table(spark, medium).withColumn("side", F.when(F.col("profit_grade") == "E", "test").otherwise("train"))
    fitted = modelling.forest_grade(table, trees=2, depth=2)
    assert {r.predicted_grade for r in modelling.with_predicted_grade(fitted.features, fitted.model, fitted.test).collect()} <= set("ABCD")
