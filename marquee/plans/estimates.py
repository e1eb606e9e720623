"""Quick estimates for sizing and exploring the data at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import json_fields, text
from marquee.plans.catalog import modelling_films
from marquee.sources.tables import Sources

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_profit_deciles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate profit deciles (rank error about n/accuracy) of the modelling films."""
    return approx_profit_deciles_from(modelling_films(spark, folder), accuracy)


def approx_profit_deciles_from(graded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate profit deciles (rank error about n/accuracy) of graded rows."""
    qs = graded.agg(F.percentile_approx("profit", DECILES, accuracy).alias("q"))
    return qs.select(F.posexplode("q").alias("i", "profit_at")).select(
        F.element_at(F.array(*[F.lit(p) for p in DECILES]), F.col("i") + 1).alias("p"), F.col("profit_at").cast("bigint")
    )


def approx_distinct_titles(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct titles per source, to size the title join."""
    src = Sources(spark, folder)
    parts = [
        src.movies().agg(F.approx_count_distinct("title", rsd).alias("d")).select(F.lit("movies").alias("source"), "d"),
        src.metadata().agg(F.approx_count_distinct(text.clean_title("movie_title"), rsd).alias("d")).select(
            F.lit("movie_metadata").alias("source"), "d"
        ),
        src.chart().agg(F.approx_count_distinct("title", rsd).alias("d")).select(F.lit("top_grossing").alias("source"), "d"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", F.col("d").cast("bigint").alias("distinct_titles"))


def approx_top_companies(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Companies credited on at least ``share`` of catalogued films, with their film counts.

    Counting per company is one map-side-combined aggregation whose state is the
    number of distinct companies, so exact counts cost no more than a sketch here
    and meet any error bound.
    """
    movies = Sources(spark, folder).movies()
    parsed = json_fields.parse_array("production_companies", json_fields.NAMED_ELEMENT)
    credited = movies.select(F.explode(text.distinct_nonempty(json_fields.names(parsed))).alias("company"))
    counts = credited.groupBy("company").agg(F.count(F.lit(1)).alias("films"))
    films = movies.count()
    return counts.filter(F.col("films") >= F.lit(share * films)).select("company", "films")
