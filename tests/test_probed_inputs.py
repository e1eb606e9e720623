"""Inputs that once went wrong: odd numbers and JSON, long chains, CSV layouts, late files and other time zones."""

import datetime
import pathlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.functions import json_fields, numbers
from marquee.operators.components import connected_components
from marquee.plans import catalog
from marquee.plans.modelling import preview_rows
from marquee.sources import schemas, tables


def test_only_decimal_text_is_a_number(spark):
    texts = ["NaN", "Infinity", "1.5d", "0x1p3", " 7.3 ", "-1e3", ".5", "5.", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(numbers.to_double("t")).collect()] == [None] * 4 + [7.3, -1000.0, 0.5, 5.0, None, None]


def test_text_behind_an_array_makes_it_invalid(spark):
    texts = ['[{"name": "a"}] junk', '\n[{"name": "a"}]\n', '[{"name": "a"', "{}", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    counts = frame.select(json_fields.array_count(json_fields.parse_array("t", json_fields.NAMED_ELEMENT)))
    assert [r[0] for r in counts.collect()] == [None, 1, None, None, None]


def test_only_one_whole_array_counts(spark):
    texts = ['[{"gender":1}] x]', '[{"gender":1}][2]', "[1],[2]", "[1]]", "[1]} x]", '[1],"b":[2]', "[1]] x [2]", '[{"a":[1,[2]]}, {"b":"]]"}]', '[{"name":"a] b"}]', "[[]]"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    counts = frame.select(json_fields.array_count(json_fields.parse_array("t", "struct<gender:int>")))
    assert [r[0] for r in counts.collect()] == [None] * 7 + [2, 1, 1]


def test_fractions_are_cut_never_rounded(spark):
    texts = ["7.9999999999999999999", "-7.99999999999999999999999", "0.99999999999999999999", "123456789012345678.9999999999999999999", "7.9", ".5", "5.", "1.5e3", "8.0000000000000000000000001x"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(numbers.to_long("t")).collect()] == [7, -7, 0, 123456789012345678, 7, 0, 5, 1500, None]


def test_elements_of_any_type_count(spark):
    texts = ["[1, 2]", '[{"name": "a"}, 3, "b"]', "[]", "[1, 2", "[1 2]"]
    parsed = json_fields.parse_array("t", json_fields.NAMED_ELEMENT)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_fields.array_count(parsed), json_fields.names(parsed)).collect()
    assert [tuple(r) for r in rows] == [(2, [None, None]), (3, ["a", None, None]), (0, []), (None, None), (None, None)]


def test_a_long_chain_is_one_cluster(spark):
    rows = [(f"n{i:04}", k) for i in range(300) for k in (i, i + 1)] + [("alone", -5)]
    clusters = {r.node: r.cluster for r in connected_components(spark.createDataFrame(rows, "node string, key int")).collect()}
    assert len(clusters) == 301 and clusters.pop("alone") == "alone" and set(clusters.values()) == {"n0000"}


def test_csv_columns_are_matched_by_name(spark, scratch):
    schema = StructType([StructField(c, StringType()) for c in ("id", "title", "budget")])
    spark.createDataFrame([("7", "x\\", "100", 'two\nlines "q"')], "budget string, extra string, id string, title string").write.option("header", True).option(
        "quoteAll", True).option("escape", '"').csv(f"{scratch}/in/a")
    spark.createDataFrame([("1", "", " t ")], "id string, budget string, title string").write.option("header", True).option("quoteAll", True).option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/in/b")
    rows = {tuple(r) for r in tables.read_source(spark, f"{scratch}/in/*", schema, "csv").collect()}
    assert rows == {("100", 'two\nlines "q"', "7"), ("1", " t ", None)}
    with pytest.raises(ValueError, match="country"):
        tables.read_source(spark, f"{scratch}/in/*", StructType([*schema, StructField("country", StringType())]), "csv")


def test_csv_under_any_path_and_with_any_header(spark, scratch):
    # Made-up exports.
    schema = StructType([StructField(c, StringType()) for c in ("id", "title")])
    folder = pathlib.Path(scratch, "my films [2020] {a}*")
    folder.mkdir()
    (folder / "plain 100%.csv").write_text("id,title\n1,x\n")
    (folder / "more.csv").write_text('\ufefftitle,"a ""long""\nname",id\r\n"y\nz",?,2\r\n')
    (folder / "empty.csv").write_text("")
    (pathlib.Path(scratch) / "my films 2").mkdir()
    (pathlib.Path(scratch) / "my films 2" / "other.csv").write_text("id,title\n3,w\n")
    read = lambda path: {tuple(r) for r in tables.read_source(spark, path, schema, "csv").collect()}
    assert read(str(folder)) == {("1", "x"), ("2", "y\nz")}
    assert read(str(folder / "plain 100%.csv")) == {("1", "x")}
    assert read(f"{scratch}/my films*") == {("1", "x"), ("2", "y\nz"), ("3", "w")}


def test_jobs_over_reordered_csv_match_parquet(spark, small, scratch):
    paths = []
    for name, schema in (("movies", schemas.MOVIES_TEXT), ("credits", schemas.CREDITS_TEXT), ("movie_metadata", schemas.METADATA_TEXT)):
        paths.append(f"{scratch}/{name}.csv")
        rows = spark.read.parquet(f"{small}/{name}.parquet").select(F.lit("x").alias("extra"), *reversed(schema.names))
        (rows.write.option("header", True).option("quoteAll", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(paths[-1]))
    for run, job in ((catalog.run_merged_catalog, catalog.merged_catalog), (catalog.run_graded_catalog, catalog.graded_catalog)):
        run(spark, *paths, f"{scratch}/{job.__name__}")
        assert sorted(map(str, spark.read.parquet(f"{scratch}/{job.__name__}").collect())) == sorted(map(str, job(spark, small).collect()))


def test_shuffled_order(spark, medium):
    graded = catalog.graded_catalog(spark, medium)
    rows = catalog.shuffled(graded, 1).select("position", "shuffled_position").toPandas()
    n = len(rows)
    assert sorted(rows.shuffled_position) == list(range(n))
    assert abs(rows.position.corr(rows.shuffled_position)) <= 4 / (n - 1) ** 0.5
    again = dict(catalog.shuffled(graded.repartition(3), 1).select("position", "shuffled_position").collect())
    assert again == dict(zip(rows.position, rows.shuffled_position, strict=True))


def test_preview_is_numbered_by_position(spark, small):
    rows = sorted(preview_rows(spark, small).collect(), key=lambda r: r.position)
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    assert all(abs(sum(map(abs, r.normalized_features)) - 1) < 1e-9 or not any(r.normalized_features) for r in rows)
