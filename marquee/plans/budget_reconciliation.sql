-- Catalogue budget against each title-matched metadata budget.
WITH f AS (SELECT id AS movie_id, title, TRY_CAST(trim(budget) AS BIGINT) AS catalog_budget FROM movies),
     m AS (SELECT movie_imdb_link, split_part(movie_title, chr(160), 1) AS clean_title, TRY_CAST(trim(budget) AS BIGINT) AS metadata_budget FROM movie_metadata),
     p AS (SELECT f.movie_id, m.movie_imdb_link, f.catalog_budget, m.metadata_budget, m.metadata_budget / f.catalog_budget AS ratio
           FROM f JOIN m ON f.title = m.clean_title WHERE f.catalog_budget > 0 AND m.metadata_budget > 0)
SELECT *, CASE WHEN abs(ratio - 1) <= 0.05 THEN 'same' WHEN ratio >= 9 THEN 'currency' ELSE 'differs' END AS verdict FROM p
