"""Declared schemas of the raw sources.

Every film source is declared all-text, as the exports arrive: numbers, dates
and JSON stay strings until a job reads them on purpose.
"""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column names of the film database export, in file order.
MOVIES_COLUMNS = [
    "id", "title", "original_title", "original_language", "release_date", "budget",
    "revenue", "popularity", "vote_average", "vote_count", "runtime", "status",
    "genres", "production_companies", "overview", "tagline", "homepage",
]

# Column names of the credits export, in file order.
CREDITS_COLUMNS = ["movie_id", "title", "cast", "crew"]

# Column names of the title-metadata site export, in file order.
METADATA_COLUMNS = [
    "movie_imdb_link", "movie_title", "color", "director_name", "num_critic_for_reviews",
    "duration", "director_facebook_likes", "actor_3_facebook_likes", "actor_2_name",
    "actor_1_facebook_likes", "gross", "genres", "actor_1_name", "num_voted_users",
    "cast_total_facebook_likes", "actor_3_name", "facenumber_in_poster", "plot_keywords",
    "num_user_for_reviews", "language", "country", "content_rating", "budget", "title_year",
    "actor_2_facebook_likes", "imdb_score", "aspect_ratio", "movie_facebook_likes",
]

# Column names of the box-office chart.
CHART_COLUMNS = [
    "title", "movie_info", "distributor", "release_date", "international_sales",
    "domestic_sales", "world_sales", "genre", "running_time", "license",
]


def text_schema(columns: list[str]) -> StructType:
    """An all-text schema over ``columns``."""
    return StructType([StructField(c, StringType(), True) for c in columns])


MOVIES_TEXT = text_schema(MOVIES_COLUMNS)
CREDITS_TEXT = text_schema(CREDITS_COLUMNS)
METADATA_TEXT = text_schema(METADATA_COLUMNS)

CHART_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in CHART_COLUMNS[:4]]
    + [StructField(c, LongType(), True) for c in CHART_COLUMNS[4:7]]
    + [StructField(c, StringType(), True) for c in CHART_COLUMNS[7:]]
)

LANDING_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), False),
        StructField("source", StringType(), False),
        StructField("file_name", StringType(), False),
        StructField("produced_at", TimestampNTZType(), False),
        StructField("received_at", TimestampNTZType(), False),
        StructField("body", StringType(), False),
    ]
)
