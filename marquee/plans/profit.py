"""Profit analytics over the graded catalogue (the modelling films)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import dates, json_fields, numbers, text
from marquee.operators.quantiles import value_at_rank
from marquee.plans.catalog import graded_catalog, modelling_films
from marquee.sources.schemas import METADATA_COLUMNS
from marquee.sources.tables import Sources


def _top_ranked(df: DataFrame, order: list, top: int) -> DataFrame:
    """The first ``top`` rows in ``order`` with a 1-based ``rank`` (distributed top-k)."""
    leaders = df.orderBy(*order).limit(top)
    return leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def studio_leaderboard_from(graded: DataFrame, movies: DataFrame, top: int = 50) -> DataFrame:
    """Top production companies by total profit of their modelling films."""
    graded = graded.select("movie_id", "profit")
    parsed = json_fields.parse_array("production_companies", json_fields.NAMED_ELEMENT)
    companies = movies.select(
        F.col("id").try_cast("bigint").alias("movie_id"),
        text.distinct_nonempty(json_fields.names(parsed)).alias("companies"),
    )
    credited = graded.join(companies, "movie_id").select(F.explode("companies").alias("company"), "profit")
    totals = credited.groupBy("company").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("profit").cast("bigint").alias("total_profit"),
        F.avg("profit").alias("avg_profit"),
    )
    ranked = _top_ranked(totals, [F.col("total_profit").desc(), F.col("company").asc()], top)
    return ranked.select("rank", "company", "films", "total_profit", "avg_profit")


def studio_leaderboard(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """Top production companies by total profit of their modelling films."""
    return studio_leaderboard_from(modelling_films(spark, folder), Sources(spark, folder).movies(), top)


def yearly_top_movies_from(graded: DataFrame, top: int = 10) -> DataFrame:
    """The most profitable modelling rows of each release year.

    ``row_number`` with a rank filter lets Spark insert a map-side group limit
    before the shuffle, so a year holding many rows sends only ``top`` per task.
    """
    w = Window.partitionBy("release_year").orderBy(F.col("position").asc())
    return (
        graded.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("release_year", F.col("rank").cast("int"), "position", "movie_id", "title", "profit")
    )


def yearly_top_movies(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The most profitable modelling rows of each release year."""
    return yearly_top_movies_from(graded_catalog(spark, folder), top)


def genre_cooccurrence_from(graded: DataFrame) -> DataFrame:
    """How often two genres occur in the same modelling film, with lift."""
    graded = graded.select(
        text.distinct_nonempty(text.split_multivalue("genres")).alias("tokens")
    )
    singles = graded.select(F.explode("tokens").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("films_x"))
    pairs = (
        graded.select("tokens", F.explode("tokens").alias("genre_a"))
        .select("genre_a", F.explode("tokens").alias("genre_b"))
        .filter(F.col("genre_a") < F.col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).alias("films"))
    )
    rows = graded.count()
    a = singles.select(F.col("genre").alias("genre_a"), F.col("films_x").alias("films_a"))
    b = singles.select(F.col("genre").alias("genre_b"), F.col("films_x").alias("films_b"))
    return (
        pairs.join(a, "genre_a").join(b, "genre_b")
        .select(
            "genre_a", "genre_b", "films",
            (F.col("films").cast("double") * rows / (F.col("films_a").cast("double") * F.col("films_b"))).alias("lift"),
        )
    )


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often two genres occur in the same modelling film, with lift."""
    return genre_cooccurrence_from(modelling_films(spark, folder, reused=True))


def grade_mix_by_decade_from(graded: DataFrame) -> DataFrame:
    """How the profit grades spread over release decades."""
    counts = (
        graded.withColumn("decade", (F.col("release_year") - F.col("release_year") % 10).cast("int"))
        .groupBy("decade", "profit_grade")
        .agg(F.count(F.lit(1)).alias("films"))
    )
    per_decade = counts.groupBy("decade").agg(F.sum("films").alias("_decade_rows"))
    return counts.join(per_decade, "decade").select(
        "decade", "profit_grade", "films", (F.col("films") / F.col("_decade_rows")).alias("share")
    )


def grade_mix_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """How the profit grades spread over release decades."""
    return grade_mix_by_decade_from(graded_catalog(spark, folder))


def _profit_stats(rows: DataFrame, key: str) -> DataFrame:
    stats = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("profit").cast("bigint").alias("total_profit"),
        F.avg("profit").alias("avg_profit"),
        F.avg((F.col("revenue") > F.col("budget")).cast("double")).alias("profitable_share"),
    )
    medians = value_at_rank(rows, [key], "profit", 0.5, "median_profit")
    return stats.join(medians, key).select(
        key, "films", "total_profit", "avg_profit", F.col("median_profit").cast("bigint"), "profitable_share"
    )


def profit_by_genre_from(graded: DataFrame) -> DataFrame:
    """Films, total, mean and median profit and profitable share per genre token."""
    rows = graded.select(
        F.explode(text.distinct_nonempty(text.split_multivalue("genres"))).alias("genre"), "profit", "revenue", "budget"
    )
    return _profit_stats(rows, "genre")


def profit_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Films, total, mean and median profit and profitable share per genre token."""
    return profit_by_genre_from(modelling_films(spark, folder, reused=True))


def profit_by_content_rating_from(graded: DataFrame) -> DataFrame:
    """Films, total, mean and median profit and profitable share per content rating."""
    graded = graded.select("content_rating", "profit", "revenue", "budget")
    return _profit_stats(graded, "content_rating")


def profit_by_content_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Films, total, mean and median profit and profitable share per content rating."""
    return profit_by_content_rating_from(modelling_films(spark, folder, reused=True))


def profit_by_release_year_from(graded: DataFrame) -> DataFrame:
    """Yearly budget, revenue and profit totals with mean ratings."""
    return graded.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("budget").cast("bigint").alias("total_budget"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
        F.sum("profit").cast("bigint").alias("total_profit"),
        F.avg("vote_average").alias("avg_vote_average"),
        F.avg("imdb_score").alias("avg_imdb_score"),
    )


def profit_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly budget, revenue and profit totals with mean ratings."""
    return profit_by_release_year_from(modelling_films(spark, folder, reused=True))


def cast_gender_mix_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of films per release year by the recorded gender code of the top-billed cast member."""
    src = Sources(spark, folder)
    cast = json_fields.parse_array("cast", "struct<gender:int>")
    codes = src.credits().select(
        F.col("movie_id").try_cast("bigint").alias("id"),
        F.coalesce(json_fields.field_at(cast, 0, "gender"), F.lit(-1)).alias("gender_code"),
    ).distinct()
    films = src.movies().select(
        F.col("id").try_cast("bigint").alias("id"), dates.text_year("release_date").alias("release_year")
    ).filter(F.col("release_year").isNotNull())
    coded = films.join(codes, "id")
    counts = coded.groupBy("release_year", "gender_code").agg(F.count(F.lit(1)).alias("films"))
    per_year = coded.select("release_year", "id").distinct().groupBy("release_year").agg(F.count(F.lit(1)).alias("_year_films"))
    return counts.join(per_year, "release_year").select(
        "release_year", F.col("gender_code").cast("int"), "films", (F.col("films") / F.col("_year_films")).alias("share")
    )


def metadata_snapshot(metadata: DataFrame) -> DataFrame:
    """One row per record link: the version with most votes, then the largest score text.

    Exact repeats collapse into one row. Most links have a single row, which is
    passed on as it is; only rows of repeated links are compared, as a grouped
    maximum that Spark combines map-side, so a link with many copies is cheap.
    """
    repeated = metadata.groupBy(F.col("movie_imdb_link").alias("_link")).count().filter("count > 1").select("_link").hint("shuffle_hash")
    same_link = F.col("movie_imdb_link") == F.col("_link")
    key = F.struct(
        numbers.whole_number("num_voted_users").alias("_votes"),
        F.col("imdb_score").alias("_score"),
        *[F.col(c) for c in METADATA_COLUMNS],
    )
    best = metadata.join(repeated, same_link, "left_semi").groupBy("movie_imdb_link").agg(F.max(key).alias("_best"))
    single = metadata.join(repeated, same_link, "left_anti").select(*METADATA_COLUMNS)
    return single.unionByName(best.select(*[F.col("_best").getField(c).alias(c) for c in METADATA_COLUMNS]))


def director_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per director: titles, mean rating, total gross and active years from de-duplicated metadata."""
    snap = metadata_snapshot(Sources(spark, folder).metadata()).filter(F.col("director_name").isNotNull())
    return snap.groupBy("director_name").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg(numbers.to_double("imdb_score")).alias("avg_imdb_score"),
        F.coalesce(F.sum(numbers.to_long("gross")), F.lit(0)).cast("bigint").alias("total_gross"),
        F.min(numbers.to_int("title_year")).alias("first_year"),
        F.max(numbers.to_int("title_year")).alias("last_year"),
    )
