"""Build the graded catalogue once and derive many reports from it.

Each report job of a folder recomputes the merge and the global positions.
When several reports are wanted together, ``run_graded_reports`` writes the
graded table once and computes every report from that table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import catalog, estimates, modelling, profit
from marquee.sources.tables import Sources

# Reports computed from the graded table alone.
GRADED_REPORTS = {
    "binary_profit_labels": catalog.binary_profit_labels_from,
    "revenue_bins": catalog.revenue_bins_from,
    "yearly_top_movies": profit.yearly_top_movies_from,
    "genre_cooccurrence": profit.genre_cooccurrence_from,
    "grade_mix_by_decade": profit.grade_mix_by_decade_from,
    "profit_by_genre": profit.profit_by_genre_from,
    "profit_by_content_rating": profit.profit_by_content_rating_from,
    "profit_by_release_year": profit.profit_by_release_year_from,
    "approx_profit_deciles": estimates.approx_profit_deciles_from,
    "genre_vocabulary": modelling.genre_vocabulary_from,
    "genre_indicators": modelling.genre_indicators_from,
    "content_rating_index": modelling.content_rating_index_from,
    "grade_label_index": modelling.grade_label_index_from,
    "feature_quartiles": modelling.feature_quartiles_from,
    "feature_vectors": modelling.feature_vectors_from,
    "single_feature_auc": modelling.single_feature_auc_from,
}


def graded_reports(graded: DataFrame, movies: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The named reports (all by default) computed from one graded table."""
    wanted = names or list(GRADED_REPORTS) + ["studio_leaderboard"]
    out = {}
    for name in wanted:
        if name == "studio_leaderboard":
            out[name] = profit.studio_leaderboard_from(graded, movies)
        else:
            out[name] = GRADED_REPORTS[name](graded)
    return out


def run_graded_reports(spark: SparkSession, folder: str, output_root: str, names: list[str] | None = None) -> None:
    """Write ``output_root/graded_catalog`` once, then each report beside it."""
    root = output_root.rstrip("/")
    catalog.graded_catalog(spark, folder).write.parquet(f"{root}/graded_catalog")
    graded = spark.read.parquet(f"{root}/graded_catalog")
    for name, frame in graded_reports(graded, Sources(spark, folder).movies(), names).items():
        frame.write.parquet(f"{root}/{name}")
