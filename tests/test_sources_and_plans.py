"""CSV exports round-trip through the reader; preparation plans stay in the JVM and partitioned."""

import os

from pyspark.sql import functions as F
from marquee.plans import catalog
from marquee.sources import schemas, tables


def test_csv_export_round_trip(spark, small, scratch):
    films = tables.movies(spark, tables.table_path(small, "movies"))
    assert films.filter(F.col("overview").contains("\n")).count() > 0 or films.filter(F.col("overview").contains('"')).count() > 0
    out = os.path.join(scratch, "movies_csv")
    (films.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = tables.read_source(spark, out, schemas.MOVIES_TEXT, fmt="csv")
    key = lambda r: tuple("" if v is None else v for v in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, films.collect()), key=key)


def test_csv_job_entry_point_matches_parquet(spark, small, scratch):
    paths = {}
    for name, schema in [("movies", schemas.MOVIES_TEXT), ("credits", schemas.CREDITS_TEXT), ("movie_metadata", schemas.METADATA_TEXT)]:
        df = tables.read_source(spark, tables.table_path(small, name), schema)
        paths[name] = os.path.join(scratch, name + ".csv")
        df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(paths[name])
    out = os.path.join(scratch, "merged")
    catalog.run_merged_catalog(spark, paths["movies"], paths["credits"], paths["movie_metadata"], out)
    got = spark.read.parquet(out)
    want = catalog.merged_catalog(spark, small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_preparation_plan_has_no_python_and_no_global_window(spark, small):
    src = tables.Sources(spark, small)
    rows = catalog.modelling_rows(src.movies(), src.credits(), src.metadata())
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan
    graded = catalog.graded_catalog(spark, small)
    plan = graded._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Window" not in plan


def test_reports_from_one_graded_table_match_the_jobs(spark, small, scratch):
    from marquee.plans import reports
    from marquee.registry import JOBS

    root = os.path.join(scratch, "reports")
    names = ["profit_by_genre", "studio_leaderboard", "feature_vectors", "grade_label_index"]
    reports.run_graded_reports(spark, small, root, names)
    for name in names:
        got = sorted(map(repr, spark.read.parquet(os.path.join(root, name)).collect()))
        want = sorted(map(repr, JOBS[name](spark, small).collect()))
        assert got == want, name
