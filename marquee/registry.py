"""Named jobs: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from marquee.plans import (
    catalog, effects, estimates, experiments, history, modelling, profit, quality,
)

JOBS = {
    "shuffle_rows": catalog.shuffle_rows,
    "preview_rows": modelling.preview_rows,
    "merged_catalog": catalog.merged_catalog,
    "graded_catalog": catalog.graded_catalog,
    "grade_boundaries": catalog.grade_boundaries,
    "catalog_counts": catalog.catalog_counts,
    "contiguous_grades": catalog.contiguous_grades,
    "binary_profit_labels": catalog.binary_profit_labels,
    "revenue_bins": catalog.revenue_bins,
    "extended_features": catalog.extended_features,
    "complete_row_loss_report": catalog.complete_row_loss_report,
    "title_match_audit": quality.title_match_audit,
    "duplicate_metadata_groups": quality.duplicate_metadata_groups,
    "hot_title_report": quality.hot_title_report,
    "budget_reconciliation": quality.budget_reconciliation,
    "source_validation_report": quality.source_validation_report,
    "studio_leaderboard": profit.studio_leaderboard,
    "yearly_top_movies": profit.yearly_top_movies,
    "genre_cooccurrence": profit.genre_cooccurrence,
    "grade_mix_by_decade": profit.grade_mix_by_decade,
    "profit_by_genre": profit.profit_by_genre,
    "profit_by_content_rating": profit.profit_by_content_rating,
    "profit_by_release_year": profit.profit_by_release_year,
    "cast_gender_mix_by_year": profit.cast_gender_mix_by_year,
    "director_stats": profit.director_stats,
    "train_test_assignment": modelling.train_test_assignment,
    "genre_vocabulary": modelling.genre_vocabulary,
    "genre_indicators": modelling.genre_indicators,
    "content_rating_index": modelling.content_rating_index,
    "grade_label_index": modelling.grade_label_index,
    "feature_quartiles": modelling.feature_quartiles,
    "feature_quartiles_approx": modelling.feature_quartiles_approx,
    "feature_vectors": modelling.feature_vectors,
    "forest_grade_model": modelling.forest_grade_model,
    "logistic_grade_model": modelling.logistic_grade_model,
    "grade_experiment": modelling.grade_experiment,
    "grade_confusion_matrix": modelling.grade_confusion_matrix,
    "grade_feature_importance": modelling.grade_feature_importance,
    "profit_feature_importance": modelling.profit_feature_importance,
    "forest_profit_model": modelling.forest_profit_model,
    "logistic_profit_model": modelling.logistic_profit_model,
    "profit_experiment": modelling.profit_experiment,
    "compare_models": modelling.compare_models,
    "single_feature_auc": modelling.single_feature_auc,
    "profit_factor_effects": effects.profit_factor_effects,
    "class_probabilities": modelling.class_probabilities,
    "revenue_interval_experiment": experiments.revenue_interval_experiment,
    "decade_backtest": experiments.decade_backtest,
    "forest_tuning": experiments.forest_tuning,
    "score_new_movies": modelling.score_new_movies,
    "film_history": history.film_history,
    "approx_profit_deciles": estimates.approx_profit_deciles,
    "approx_distinct_titles": estimates.approx_distinct_titles,
    "approx_top_companies": estimates.approx_top_companies,
}
