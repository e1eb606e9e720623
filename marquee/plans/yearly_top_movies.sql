-- The ten most profitable graded rows of each release year.
SELECT release_year, CAST(rk AS INTEGER) AS rank, position, movie_id, title, profit
FROM (SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY position) AS rk FROM {graded_catalog})
WHERE rk <= 10
