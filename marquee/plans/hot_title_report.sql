-- The twenty most frequent cleaned metadata titles with their share of rows.
WITH t AS (SELECT split_part(movie_title, chr(160), 1) AS clean_title, count(*) AS rows FROM movie_metadata GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, clean_title COLLATE "C") AS rk FROM t)
SELECT CAST(rk AS INTEGER) AS rank, clean_title, rows, rows / (SELECT count(*) FROM movie_metadata) AS share FROM r WHERE rk <= 20
