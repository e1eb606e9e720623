"""Every version of each film with the period in which it was the current one.

A film's versions are its row of the film table, which holds until the first
delivery, and then its delivered records in the order in which their files were
produced. A late file therefore takes its place among the earlier ones. Records
that change nothing make no version.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.rows import row_digest
from marquee.plans.deliveries import VERSION, first_deliveries, quarantine_frame, source_records
from marquee.session import scratch_path
from marquee.sources import tables
from marquee.sources.schemas import MOVIES_COLUMNS
from marquee.sources.tables import Sources


def film_versions(movies: DataFrame, landing: DataFrame) -> DataFrame:
    """All records of every film, with the ``VERSION`` columns of their file; these are null for rows of the film table."""
    snapshot = movies.select(F.col("id").try_cast("bigint").alias("id"), *MOVIES_COLUMNS[1:])
    return snapshot.unionByName(source_records(first_deliveries(landing), "movies"), allowMissingColumns=True)


def history_frame(versions: DataFrame) -> DataFrame:
    """``versions`` without those equal to the one before, numbered, each with its period of validity.

    Versions are compared and numbered within each film and day of production,
    and one row per day carries the rest over to the next day. A film with very
    many deliveries is thus spread over many tasks.
    """
    spark = versions.sparkSession
    marked = versions.withColumns({
        # The film table's own row comes before any day.
        "_day": F.coalesce(F.to_date("produced_at"), F.lit("0001-01-01").cast("date")), "_digest": row_digest(MOVIES_COLUMNS),
    })
    path = scratch_path(spark, "film-versions")
    marked.write.parquet(path)
    marked = spark.read.parquet(path)

    day = ["id", "_day"]
    order = [*[F.asc_nulls_first(c) for c in VERSION], F.asc("_digest")]
    in_day, days = Window.partitionBy(*day).orderBy(*order), Window.partitionBy("id").orderBy("_day")
    # Null file columns sort first in a struct as well.
    last = marked.groupBy(*day).agg(F.max(F.struct(*VERSION, "_digest")).alias("_last"))
    last = last.select(*day, F.lag("_last._digest").over(days).alias("_digest_before"))
    compared = marked.withColumn("_previous", F.lag("_digest").over(in_day)).join(last, day)
    changed = compared.filter(~F.coalesce("_previous", "_digest_before").eqNullSafe(F.col("_digest")))
    changed = changed.drop("_previous", "_digest_before", "_digest")

    columns = [*MOVIES_COLUMNS[1:], "file_id"]
    in_day = Window.partitionBy(*day).orderBy(*order[:-1])
    placed = changed.withColumns({"_place": F.row_number().over(in_day), "_next": F.lead("produced_at").over(in_day)})
    sizes = placed.groupBy(*day).agg(F.count(F.lit(1)).alias("_versions"), F.min("produced_at").alias("_first"))
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*day, F.coalesce(F.sum("_versions").over(before), F.lit(0)).alias("_before"), F.lead("_first").over(days).alias("_next_day"))
    return placed.join(sizes, day).select(
        "id", (F.col("_before") + F.col("_place")).cast("int").alias("version"), F.col("produced_at").alias("valid_from"),
        F.coalesce("_next", "_next_day").alias("valid_to"), "file_id", *columns[:-1],
    )


def valid_at(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The film table as it was at ``moment``: at most one row of each film."""
    at = F.lit(moment).cast("timestamp_ntz")
    current = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(current).select(*MOVIES_COLUMNS)


def film_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each film with its period of validity."""
    src = Sources(spark, folder)
    return history_frame(film_versions(src.movies(), src.landing()))


def run_film_history(spark: SparkSession, movies_path: str, landing_path: str, output_path: str, quarantine_path: str) -> None:
    """Write the history to a new location and the rejected film records beside it."""
    landing = tables.landing(spark, landing_path)
    quarantine_frame(landing.filter(F.col("source") == "movies")).write.parquet(quarantine_path)
    history_frame(film_versions(tables.movies(spark, movies_path), landing)).write.parquet(output_path)
