"""Data-quality reports on the raw sources: match audits, copies, skew and rule counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import dates, json_fields, numbers, text
from marquee.functions.rows import row_digest
from marquee.sources.schemas import CREDITS_COLUMNS, METADATA_COLUMNS
from marquee.sources.tables import Sources


def title_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per film: metadata rows matching its title exactly, and after case/space folding.

    Metadata is first reduced to one count per (folded) title, so the hot
    placeholder title is combined map-side and never meets the films row by row.
    """
    src = Sources(spark, folder)
    meta = src.metadata().select(text.clean_title("movie_title").alias("clean_title"))
    exact = meta.groupBy("clean_title").agg(F.count(F.lit(1)).alias("exact_matches"))
    folded = (
        meta.select(text.fold("clean_title").alias("folded"))
        .groupBy("folded")
        .agg(F.count(F.lit(1)).alias("folded_matches"))
    )
    films = src.movies().select(F.col("id").try_cast("bigint").alias("id"), "title")
    out = (
        films.join(exact, films.title == exact.clean_title, "left")
        .join(folded, text.fold(films.title) == folded.folded, "left")
        .select(
            "id",
            "title",
            F.coalesce("exact_matches", F.lit(0)).cast("bigint").alias("exact_matches"),
            F.coalesce("folded_matches", F.lit(0)).cast("bigint").alias("folded_matches"),
        )
    )
    return out.withColumn(
        "status",
        F.when(F.col("exact_matches") > 0, "exact").when(F.col("folded_matches") > 0, "folded_only").otherwise("none"),
    )


def duplicate_metadata_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows identical in all columns that occur at least twice, with copy counts."""
    meta = Sources(spark, folder).metadata()
    return (
        meta.groupBy(*METADATA_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("movie_imdb_link", "movie_title", "num_voted_users", "copies")
    )


def hot_title_report(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The most frequent cleaned metadata titles with their share of all rows."""
    meta = Sources(spark, folder).metadata().select(text.clean_title("movie_title").alias("clean_title"))
    counts = meta.groupBy("clean_title").agg(F.count(F.lit(1)).alias("rows"))
    total = meta.count()
    leaders = counts.orderBy(F.col("rows").desc(), F.col("clean_title").asc()).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("clean_title").asc())))
    return ranked.select(
        F.col("rank").cast("int"), "clean_title", "rows", (F.col("rows") / F.lit(float(total) if total else None)).alias("share")
    )


def budget_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue budget against each title-matched metadata budget, flagging currency slips."""
    src = Sources(spark, folder)
    films = src.movies().select(
        F.col("id").try_cast("bigint").alias("movie_id"), "title", numbers.whole_number("budget").alias("catalog_budget")
    ).filter(F.col("catalog_budget") > 0)
    meta = src.metadata().select(
        "movie_imdb_link",
        text.clean_title("movie_title").alias("clean_title"),
        numbers.whole_number("budget").alias("metadata_budget"),
    ).filter(F.col("metadata_budget") > 0)
    ratio = F.col("metadata_budget") / F.col("catalog_budget")
    return (
        films.join(meta, films.title == meta.clean_title, "inner")
        .select("movie_id", "movie_imdb_link", "catalog_budget", "metadata_budget", ratio.alias("ratio"))
        .withColumn(
            "verdict",
            F.when(F.abs(F.col("ratio") - 1) <= 0.05, "same").when(F.col("ratio") >= 9, "currency").otherwise("differs"),
        )
    )


def _rule_rows(table: str, total: str, rules: list[tuple[str, str]], frame: DataFrame) -> DataFrame:
    stacked = ", ".join(f"'{rule}', `{rule}`" for rule, _ in rules)
    return frame.selectExpr(
        f"'{table}' as table_name", f"stack({len(rules)}, {stacked}) as (rule, bad_rows)", f"`{total}` as total_rows"
    )


def source_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-violation counts per source table, so problems show before the merge drops rows."""
    src = Sources(spark, folder)
    movies, credits, meta = src.movies(), src.credits(), src.metadata()

    companies = json_fields.parse_array("production_companies", json_fields.NAMED_ELEMENT)
    movie_counts = movies.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(dates.iso_date("release_date").isNull()).alias("release_date_not_iso"),
        F.count_if(F.col("revenue").isNull() | (F.col("revenue") == "0")).alias("revenue_unknown"),
        F.count_if(companies.isNull()).alias("companies_invalid"),
        F.count_if(F.col("title") != text.strip_edges("title")).alias("title_edge_space"),
    )
    movie_rules = [("release_date_not_iso", ""), ("revenue_unknown", ""), ("companies_invalid", ""), ("title_edge_space", "")]

    def rows_where(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0))

    # Equal rows are counted first, so one pass over each table serves all of its rules.
    known = movies.select(F.col("id").try_cast("bigint").alias("_known_id")).distinct()
    cast = json_fields.parse_array("cast", "struct<gender:int>")
    credit_rows = credits.groupBy(
        F.col("movie_id").try_cast("bigint").alias("movie_id"), cast.isNull().alias("_cast_invalid"), row_digest(CREDITS_COLUMNS).alias("_d")
    ).agg(F.count(F.lit(1)).alias("_copies"))
    credit_counts = credit_rows.join(known, F.col("movie_id") == F.col("_known_id"), "left").agg(
        rows_where(F.lit(True)).alias("_total"),
        rows_where(F.col("_cast_invalid")).alias("cast_invalid"),
        rows_where(F.col("_known_id").isNull()).alias("unknown_movie"),
        (rows_where(F.lit(True)) - F.count(F.lit(1))).alias("repeated_row"),
    )
    credit_rules = [("cast_invalid", ""), ("repeated_row", ""), ("unknown_movie", "")]

    unreadable = numbers.whole_number("budget").isNull().alias("_unreadable")
    per_link = (
        meta.groupBy("movie_imdb_link", unreadable, row_digest(METADATA_COLUMNS).alias("_d")).agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("movie_imdb_link")
        .agg(F.count(F.lit(1)).alias("_versions"), rows_where(F.col("_unreadable")).alias("_unreadable"), F.sum("_copies").alias("_copies"))
    )
    meta_counts = per_link.agg(
        rows_where(F.lit(True)).alias("_total"),
        F.coalesce(F.sum("_unreadable"), F.lit(0)).alias("budget_unreadable"),
        (rows_where(F.lit(True)) - F.coalesce(F.sum("_versions"), F.lit(0))).alias("repeated_row"),
        rows_where(F.col("_versions") > 1).alias("link_repeated"),
    )
    meta_rules = [("budget_unreadable", ""), ("repeated_row", ""), ("link_repeated", "")]

    parts = [
        _rule_rows("movies", "_total", movie_rules, movie_counts),
        _rule_rows("credits", "_total", credit_rules, credit_counts),
        _rule_rows("movie_metadata", "_total", meta_rules, meta_counts),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "rule", F.col("bad_rows").cast("bigint"), F.col("total_rows").cast("bigint"))


def run_source_validation_report(spark: SparkSession, folder: str, output_path: str) -> None:
    """Write the rule-violation report table."""
    source_validation_report(spark, folder).write.parquet(output_path)
