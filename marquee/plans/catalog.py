"""The merged and graded film catalogues.

The merge inner-joins three sources: the film export (``movies``), its
credits (``credits``, joined on the film id) and title-keyed metadata from a
second site (``movie_metadata``, joined on the film title against the
metadata title cut at its first no-break space). Matching is exact and keeps
bag semantics: remakes sharing a title and repeated rows multiply rows.

JSON lists are reduced to scalars before any join, so the shuffles carry a few
narrow columns; the complete-row filter is written after the joins and
Catalyst pushes each column's test into the side that produces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import dates, json_fields, numbers, text
from marquee.functions.bins import bin_low, equal_width_bin
from marquee.operators.features import seeded_unit
from marquee.operators.positions import Positioned, band_grade, boundary_positions, global_position
from marquee.session import checkpoint_root
from marquee.sources.tables import Sources

# Columns of the merged table (the script's variant) whose nulls drop a row.
MERGED_REQUIRED = [
    "production_companies", "title", "vote_average", "revenue", "release_year", "release_month",
    "cast_number", "first_cast_gender", "second_cast_gender", "genres", "content_rating",
    "budget", "duration", "cast_total_facebook_likes", "imdb_score", "movie_facebook_likes",
]

MERGED_COLUMNS = ["movie_id", "movie_imdb_link"] + MERGED_REQUIRED

# Columns the graded table (the notebook's variant) keeps before typing.
GRADED_REQUIRED = [
    "title", "vote_average", "popularity", "release_year", "release_month", "cast_number",
    "first_cast_gender", "second_cast_gender", "duration", "genres", "num_voted_users",
    "cast_total_facebook_likes", "num_user_for_reviews", "content_rating", "budget",
    "imdb_score", "revenue",
]

# Text columns read as int, and as bigint, in the graded table.
GRADED_INT_COLUMNS = [
    "vote_average", "popularity", "imdb_score", "num_voted_users", "num_user_for_reviews",
    "cast_total_facebook_likes",
]
GRADED_LONG_COLUMNS = ["budget", "revenue"]

GRADED_COLUMNS = [
    "position", "movie_id", "movie_imdb_link", "title", "vote_average", "popularity",
    "release_year", "release_month", "cast_number", "first_cast_gender", "second_cast_gender",
    "duration", "genres", "num_voted_users", "cast_total_facebook_likes", "num_user_for_reviews",
    "content_rating", "budget", "imdb_score", "revenue", "profit", "profit_grade",
]


def credit_scalars(credits: DataFrame, missing_gender: int = 0) -> DataFrame:
    """Per credits row: the film id and the scalars read from the cast and crew lists.

    ``cast_number`` holds the crew size, as in the original merge, where the
    cast count was overwritten by the crew count.
    """
    parsed = credits.select(
        F.col("movie_id").try_cast("bigint").alias("movie_id"),
        json_fields.parse_array("cast", "struct<gender:int>").alias("_cast"),
        json_fields.parse_array("crew", "struct<department:string>").alias("_crew"),
    )
    cast, crew = F.col("_cast"), F.col("_crew")
    scalars = F.struct(
        json_fields.array_count(crew).alias("cast_number"),
        json_fields.array_count(cast).alias("cast_count"),
        json_fields.known_code(json_fields.field_at(cast, 0, "gender"), missing_gender).alias("first_cast_gender"),
        json_fields.known_code(json_fields.field_at(cast, 1, "gender"), missing_gender).alias("second_cast_gender"),
    )
    # Emitting the scalars through a generator keeps later filters on them from
    # being pushed below the parse, which would parse each list a second time.
    return parsed.select("movie_id", F.inline(F.array(scalars)))


def joined_catalog(
    movies: DataFrame,
    credits: DataFrame,
    metadata: DataFrame,
    movie_columns: dict,
    metadata_columns: list[str],
    people: DataFrame | None = None,
) -> DataFrame:
    """movies ⋈ credits on id, then ⋈ metadata on the cleaned title (bag semantics).

    ``people`` may pass credit scalars computed (and kept) beforehand, which a
    streaming job reuses across micro-batches instead of parsing credits again.
    """
    # Derived film columns leave through a generator, so filters on them stay
    # above it instead of re-evaluating their (possibly JSON-parsing) inputs.
    films = movies.select(
        F.col("id").try_cast("bigint").alias("movie_id"),
        F.col("title"),
        F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in movie_columns.items()]))),
    )
    people = credit_scalars(credits) if people is None else people
    meta = metadata.select(
        "movie_imdb_link",
        text.clean_title("movie_title").alias("_clean_title"),
        *metadata_columns,
    )
    return (
        films.join(people, "movie_id", "inner")
        .join(meta, F.col("title") == F.col("_clean_title"), "inner")
        .drop("_clean_title")
    )


def all_present(columns: list[str]):
    """One conjunction of IS NOT NULL tests (empty strings stay)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def merged_rows(movies: DataFrame, credits: DataFrame, metadata: DataFrame) -> DataFrame:
    """The script's merged rows before the complete-row filter."""
    parsed = movies.withColumn(
        "_companies", json_fields.parse_array("production_companies", json_fields.NAMED_ELEMENT)
    )
    companies = F.col("_companies")
    names = F.transform(json_fields.names(companies), lambda n: text.remove_chars(n, "/"))
    movie_columns = {
        "vote_average": F.col("vote_average"),
        "revenue": F.col("revenue"),
        "release_year": dates.text_year("release_date"),
        "release_month": dates.text_month("release_date"),
        "production_companies": F.when(companies.isNotNull(), json_fields.join_nonempty(names)),
    }
    meta_columns = [
        "genres", "content_rating", "budget", "duration", "cast_total_facebook_likes",
        "imdb_score", "movie_facebook_likes",
    ]
    return joined_catalog(parsed, credits, metadata, movie_columns, meta_columns).select(*MERGED_COLUMNS)


def merged_catalog_frame(movies: DataFrame, credits: DataFrame, metadata: DataFrame) -> DataFrame:
    """Merged rows whose 16 reference columns are all present."""
    return merged_rows(movies, credits, metadata).filter(all_present(MERGED_REQUIRED))


# Extra per-row features carried alongside the graded columns on request.
EXTENDED_COLUMNS = ["cast_count", "crew_count", "runtime", "movie_facebook_likes", "companies", "company_count"]


# Metadata columns the modelling rows read.
MODELLING_METADATA = [
    "movie_imdb_link", "movie_title", "genres", "content_rating", "budget", "duration", "cast_total_facebook_likes",
    "imdb_score", "num_voted_users", "num_user_for_reviews",
]


def modelling_rows(
    movies: DataFrame, credits: DataFrame, metadata: DataFrame, extended: bool = False, people: DataFrame | None = None,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """The notebook's typed rows: complete, read as numbers, complete again, budget > 1.

    With ``extended``, each row also carries the true cast and crew sizes, the
    runtime, the film's likes and its production companies from the very
    source rows that produced it. ``carried`` columns of ``movies`` pass
    through, which tells rows of a repeated film apart.
    """
    companies = json_fields.parse_array("production_companies", json_fields.NAMED_ELEMENT)
    movie_columns = {
        "vote_average": F.col("vote_average"),
        "popularity": F.col("popularity"),
        "revenue": F.col("revenue"),
        "release_year": dates.text_year("release_date"),
        "release_month": dates.text_month("release_date"),
    } | {c: F.col(c) for c in carried}
    meta_columns = [
        "genres", "content_rating", "budget", "duration", "cast_total_facebook_likes",
        "imdb_score", "num_voted_users", "num_user_for_reviews",
    ]
    if extended:
        movie_columns["companies"] = json_fields.names(companies)
        meta_columns = meta_columns + ["movie_facebook_likes"]
    joined = joined_catalog(movies, credits, metadata, movie_columns, meta_columns, people)
    complete = joined.filter(all_present(GRADED_REQUIRED))
    typed = complete.withColumns(
        {c: numbers.to_int(c) for c in GRADED_INT_COLUMNS}
        | {c: numbers.to_long(c) for c in GRADED_LONG_COLUMNS}
    )
    kept = typed.filter(all_present(GRADED_REQUIRED) & (F.col("budget") > 1)).withColumn(
        "profit", F.col("revenue") - F.col("budget")
    )
    if extended:
        kept = kept.withColumns(
            {
                "crew_count": F.col("cast_number"),
                "runtime": numbers.to_int("duration"),
                "movie_facebook_likes": numbers.to_int("movie_facebook_likes"),
                "company_count": json_fields.array_count(F.col("companies")),
            }
        )
    return kept


def profit_order() -> list:
    """Profit descending, ties by film id, record link, then the remaining columns."""
    rest = [c for c in GRADED_COLUMNS if c not in ("position", "movie_id", "movie_imdb_link", "profit", "profit_grade")]
    return [F.col("profit").desc(), F.col("movie_id").asc(), F.col("movie_imdb_link").asc()] + [
        F.col(c).asc() for c in rest
    ]


def grade_rows(rows: DataFrame, gap: int = 1) -> Positioned:
    """Position rows by profit and grade them A-E by position."""
    positioned = global_position(rows, profit_order())
    graded = positioned.frame.withColumn("profit_grade", band_grade(F.col("position"), positioned.rows, gap=gap))
    return Positioned(graded.select(*GRADED_COLUMNS), positioned.rows)


def graded_catalog_frames(movies: DataFrame, credits: DataFrame, metadata: DataFrame, gap: int = 1) -> Positioned:
    return grade_rows(modelling_rows(movies, credits, metadata), gap=gap)


def graded(spark: SparkSession, folder: str, gap: int = 1) -> Positioned:
    src = Sources(spark, folder)
    return graded_catalog_frames(src.movies(), src.credits(), src.metadata(), gap=gap)


def modelling_films(spark: SparkSession, folder: str, reused: bool = False) -> DataFrame:
    """The rows of the graded catalogue without position and grade, so nothing has to be sorted.

    ``reused`` writes them to the checkpoint folder, for jobs that read them more than once.
    """
    src = Sources(spark, folder)
    rows = modelling_rows(src.movies(), src.credits(), src.metadata())
    if reused:
        checkpoint_root(spark)
        return rows.checkpoint()
    return rows


def shuffled(graded: DataFrame, seed: int = 42) -> DataFrame:
    """Graded rows with ``shuffled_position``, their place in a random order that depends on the seed alone."""
    order = [seeded_unit(seed, "position"), F.col("position")]
    return global_position(graded, order, out="shuffled_position").frame


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def shuffle_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The graded films in random order, to undo the sort by profit before training."""
    return shuffled(graded_catalog(spark, folder), seed).select("shuffled_position", "position", "movie_id", "profit_grade")


def merged_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Films, credits and title metadata merged into complete rows (the original script)."""
    src = Sources(spark, folder)
    return merged_catalog_frame(src.movies(), src.credits(), src.metadata())


def graded_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Typed complete films with budget above 1, profit, global profit position and A-E grade."""
    return graded(spark, folder).frame


def grade_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Profit at the band-edge positions, to read off each grade's profit range."""
    g = graded(spark, folder)
    edges = boundary_positions(g.rows)
    return g.frame.filter(F.col("position").isin(edges)).select("position", "profit", "profit_grade")


def catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merged complete rows, modelling rows, band size and profitable modelling rows, counted over one merge."""
    src = Sources(spark, folder)
    movie_columns = {c: F.col(c) for c in ("vote_average", "popularity", "revenue")} | {
        "release_year": dates.text_year("release_date"),
        "release_month": dates.text_month("release_date"),
        "production_companies": json_fields.parse_array("production_companies", json_fields.NAMED_ELEMENT).isNotNull(),
    }
    meta_columns = [*(c for c in MODELLING_METADATA if c not in ("movie_imdb_link", "movie_title")), "movie_facebook_likes"]
    joined = joined_catalog(src.movies(), src.credits(), src.metadata(), movie_columns, meta_columns)
    merged = all_present([c for c in MERGED_REQUIRED if c != "production_companies"]) & F.col("production_companies")
    number = {c: numbers.to_int(c) for c in GRADED_INT_COLUMNS} | {c: numbers.to_long(c) for c in GRADED_LONG_COLUMNS}
    model = all_present(GRADED_REQUIRED) & (number["budget"] > 1)
    for value in number.values():
        model = model & value.isNotNull()
    counts = joined.agg(
        F.count_if(merged).alias("merged_rows"),
        F.count_if(model).alias("graded_rows"),
        F.count_if(model & (number["revenue"] > number["budget"])).alias("profitable_rows"),
    )
    return counts.select(
        "merged_rows",
        "graded_rows",
        F.floor(F.col("graded_rows") / 5).cast("bigint").alias("band_size"),
        F.col("profitable_rows").cast("bigint"),
    )


def contiguous_grades(spark: SparkSession, folder: str) -> DataFrame:
    """A-E in five contiguous position bands of n div 5 rows; E also takes the remainder."""
    g = graded(spark, folder, gap=0)
    return g.frame.select("position", "movie_id", "profit", F.col("profit_grade").alias("grade"))


def binary_profit_labels_from(graded: DataFrame) -> DataFrame:
    """1 when a modelling film's revenue exceeds its budget, else 0."""
    return graded.select("position", "movie_id", (F.col("revenue") > F.col("budget")).cast("int").alias("profitable"))


def binary_profit_labels(spark: SparkSession, folder: str) -> DataFrame:
    """1 when a modelling film's revenue exceeds its budget, else 0."""
    return binary_profit_labels_from(graded_catalog(spark, folder))


def extended_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The graded rows with the columns of ``EXTENDED_COLUMNS`` besides."""
    src = Sources(spark, folder)
    rows = modelling_rows(src.movies(), src.credits(), src.metadata(), extended=True)
    return global_position(rows, profit_order() + [F.col(c).asc() for c in EXTENDED_COLUMNS]).frame


def extended_features(spark: SparkSession, folder: str) -> DataFrame:
    """The proposal's extra features per graded row: true cast and crew sizes, runtime,
    film likes and production companies ('/' kept)."""
    return extended_rows(spark, folder).select("position", "movie_id", *EXTENDED_COLUMNS)


def revenue_bins(spark: SparkSession, folder: str, start: int = 81_000_000, width: int = 200_000_000, bins: int = 10) -> DataFrame:
    """One of ``bins`` equal revenue intervals; both end bins are open."""
    return revenue_bins_from(graded_catalog(spark, folder), start, width, bins)


def revenue_bins_from(graded: DataFrame, start: int = 81_000_000, width: int = 200_000_000, bins: int = 10) -> DataFrame:
    """One of ``bins`` equal revenue intervals of ``width`` from ``start``; both end bins are open."""
    bin_no = equal_width_bin(F.col("revenue"), start, width, bins)
    return graded.select(
        "position", "movie_id", "revenue", bin_no.alias("revenue_bin"), bin_low(bin_no, start, width).alias("bin_low")
    )


def complete_row_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each merged column, how many joined rows its nulls remove; '*' for any column."""
    src = Sources(spark, folder)
    joined = merged_rows(src.movies(), src.credits(), src.metadata())
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in MERGED_REQUIRED]
    aggs.append(F.count_if(~all_present(MERGED_REQUIRED)).alias("*"))
    aggs.append(F.count(F.lit(1)).alias("_joined"))
    totals = joined.agg(*aggs)
    names = MERGED_REQUIRED + ["*"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) as (column_name, null_rows)", "_joined as joined_rows").select(
        "column_name", F.col("null_rows").cast("bigint"), F.col("joined_rows").cast("bigint")
    )


# ---------------------------------------------------------------------------
# Entry points that read explicit source locations and write their table


def run_merged_catalog(spark: SparkSession, movies_path: str, credits_path: str, metadata_path: str, output_path: str) -> None:
    """Read the three exports with their all-text schemas and write the merged table."""
    from marquee.sources import tables

    merged_catalog_frame(
        tables.movies(spark, movies_path), tables.credits(spark, credits_path), tables.metadata(spark, metadata_path)
    ).write.parquet(output_path)


def run_graded_catalog(spark: SparkSession, movies_path: str, credits_path: str, metadata_path: str, output_path: str) -> None:
    """Read the three exports with their all-text schemas and write the graded table."""
    from marquee.sources import tables

    graded_catalog_frames(
        tables.movies(spark, movies_path), tables.credits(spark, credits_path), tables.metadata(spark, metadata_path)
    ).frame.write.parquet(output_path)
