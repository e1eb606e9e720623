"""Column functions on small hand-built rows, including malformed ones."""

from pyspark.sql import functions as F

from marquee.functions import dates, json_fields, numbers, text


def _one(spark, values, expr, schema="c string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_cast_counts_and_genders(spark):
    cells = ['[{"gender":2},{"gender":1}]', '[{"gender":0},{"gender":2}]', '[{"gender":1}]', "[]", "[{}]",
             '[{"id":1}]', '[{"gender":null}]', "oops", None, '{"gender":1}', '[{"gender":2},{"gender":1}']
    parsed = json_fields.parse_array("c", "struct<gender:int>")
    counts = _one(spark, cells, json_fields.array_count(parsed))
    first = _one(spark, cells, json_fields.known_code(json_fields.field_at(parsed, 0, "gender")))
    second = _one(spark, cells, json_fields.known_code(json_fields.field_at(parsed, 1, "gender")))
    assert counts == [2, 2, 1, 0, 1, 1, 1, None, None, None, None]
    assert first == [2, None, 1, None, None, None, None, None, None, None, None]
    assert second == [1, 2, None, None, None, None, None, None, None, None, None]


def test_company_names_join(spark):
    cells = ['[{"name":"A/B Films"},{"name":"C"}]', '[{"name":""},{"name":"C"}]', "[]",
             '[{"name":"A"},{"name":""},{"name":"C"}]', "bad"]
    parsed = json_fields.parse_array("c", json_fields.NAMED_ELEMENT)
    joined = F.when(parsed.isNotNull(), json_fields.join_nonempty(json_fields.names(parsed)))
    stripped = F.when(parsed.isNotNull(), json_fields.join_nonempty(
        F.transform(json_fields.names(parsed), lambda n: text.remove_chars(n, "/"))))
    assert _one(spark, cells, joined) == ["A/B Films|C", "C", "", "A||C", None]
    assert _one(spark, cells, stripped) == ["AB Films|C", "C", "", "A||C", None]


def test_release_parts(spark):
    cells = ["2009-12-10", None, "2009", "2009/05/01", "2009-02-30", "20x9-01-01", "2009-1-5"]
    assert _one(spark, cells, dates.text_year("c")) == [2009, None, 2009, 2009, 2009, None, 2009]
    assert _one(spark, cells, dates.text_month("c")) == [12, None, None, 5, 2, 1, None]
    assert _one(spark, cells, dates.is_iso_date("c")) == [True, None, False, False, False, False, False]


def test_clean_title_and_fold(spark):
    cells = ["Alpha\u00a0", "A\u00a0B", "Alpha ", None]
    assert _one(spark, cells, text.clean_title("c")) == ["Alpha", "A", "Alpha ", None]
    assert _one(spark, [" The Film\u00a0", "THE FILM", "\tthe film \n"], text.fold("c")) == ["the film"] * 3


def test_multivalue_split_keeps_empty_tokens(spark):
    assert _one(spark, ["a||b", "", "a|", None], text.split_multivalue("c")) == [["a", "", "b"], [""], ["a", ""], None]


def test_numbers_from_text(spark):
    cells = ["7.9", "-7.9", "x", "3000000000", " 12 ", "1e3", "", "n/a"]
    assert _one(spark, cells, numbers.to_int("c")) == [7, -7, None, None, 12, 1000, None, None]
    assert _one(spark, cells, numbers.to_long("c")) == [7, -7, None, 3000000000, 12, 1000, None, None]
    assert _one(spark, cells, numbers.whole_number("c")) == [None, None, None, 3000000000, 12, None, None, None]
