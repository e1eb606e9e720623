-- Five contiguous position bands of n div 5 rows; E takes the remainder.
WITH g AS (SELECT * FROM {graded_catalog}), n AS (SELECT count(*) // 5 AS c FROM g)
SELECT position, movie_id, profit,
       CASE WHEN position < c THEN 'A' WHEN position < 2 * c THEN 'B' WHEN position < 3 * c THEN 'C'
            WHEN position < 4 * c THEN 'D' ELSE 'E' END AS grade
FROM g, n
