-- 1 when revenue exceeds budget, else 0.
SELECT position, movie_id, CAST(revenue > budget AS INTEGER) AS profitable FROM {graded_catalog}
