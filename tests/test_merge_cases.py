"""The merge on small hand-built rows (made up for the test), including odd ones."""

from marquee.plans import catalog
from marquee.sources.schemas import CREDITS_TEXT, METADATA_COLUMNS, METADATA_TEXT, MOVIES_COLUMNS, MOVIES_TEXT

NBSP = "\u00a0"
CAST = '[{"gender": 2}, {"gender": 1}, {"gender": 2}]'
CREW = '[{"department": "A"}, {"department": "B"}, {"department": "C"}, {"department": "D"}, {"department": "E"}]'


def _movie(spark_rows, **values):
    row = {c: None for c in MOVIES_COLUMNS}
    row.update({"release_date": "2009-12-10", "vote_average": "7.9", "popularity": "12.5", "revenue": "500",
                "production_companies": '[{"name": "A/B Films"}, {"name": "C"}]'})
    row.update(values)
    spark_rows.append(tuple(row[c] for c in MOVIES_COLUMNS))


def _meta(rows, **values):
    row = {c: None for c in METADATA_COLUMNS}
    row.update({"genres": "Drama||Comedy", "content_rating": "PG", "budget": "100", "duration": "90",
                "cast_total_facebook_likes": "10", "imdb_score": "6.6", "movie_facebook_likes": "3",
                "num_voted_users": "1000", "num_user_for_reviews": "12"})
    row.update(values)
    rows.append(tuple(row[c] for c in METADATA_COLUMNS))


def _frames(spark, movies, credits, meta):
    return (spark.createDataFrame(movies, MOVIES_TEXT), spark.createDataFrame(credits, CREDITS_TEXT),
            spark.createDataFrame(meta, METADATA_TEXT))


def test_repeated_titles_multiply_and_case_does_not_match(spark):
    movies, meta = [], []
    _movie(movies, id="1", title="Alpha")
    _movie(movies, id="2", title="Alpha")
    _movie(movies, id="3", title="beta")
    credits = [(str(i), "t", CAST, CREW) for i in (1, 2, 3)]
    _meta(meta, movie_imdb_link="l1", movie_title="Alpha" + NBSP)
    _meta(meta, movie_imdb_link="l2", movie_title="Alpha" + NBSP + "extra")
    _meta(meta, movie_imdb_link="l3", movie_title="Beta" + NBSP)
    rows = catalog.merged_catalog_frame(*_frames(spark, movies, credits, meta)).collect()
    assert sorted((r["movie_id"], r["movie_imdb_link"]) for r in rows) == [(1, "l1"), (1, "l2"), (2, "l1"), (2, "l2")]
    r = rows[0]
    assert r["cast_number"] == 5 and r["first_cast_gender"] == 2 and r["second_cast_gender"] == 1
    assert r["production_companies"] == "AB Films|C"
    assert (r["release_year"], r["release_month"]) == (2009, 12)


def test_incomplete_rows_and_budget_threshold(spark):
    movies, meta = [], []
    for i, title in enumerate(["b0", "b1", "b2", "bnull", "nogender", "ok"], start=1):
        _movie(movies, id=str(i), title=title)
    credits = [(str(i), "t", CAST, CREW) for i in range(1, 7)]
    credits[4] = ("5", "t", '[{"gender": 0}, {"gender": 1}]', CREW)
    for title, budget in [("b0", "0"), ("b1", "1"), ("b2", "2"), ("bnull", None), ("nogender", "5"), ("ok", " 7.9 ")]:
        _meta(meta, movie_imdb_link="l-" + title, movie_title=title + NBSP, budget=budget)
    frames = _frames(spark, movies, credits, meta)
    modelling = {r["title"]: r for r in catalog.modelling_rows(*frames).collect()}
    assert set(modelling) == {"b2", "ok"}
    assert modelling["ok"]["budget"] == 7 and modelling["ok"]["vote_average"] == 7
    assert modelling["ok"]["popularity"] == 12 and modelling["ok"]["imdb_score"] == 6
    assert modelling["b2"]["profit"] == 498
    merged = {r["title"] for r in catalog.merged_catalog_frame(*frames).collect()}
    assert merged == {"b0", "b1", "b2", "ok"}
