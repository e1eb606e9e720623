-- Profit statistics per distinct non-empty genre token, median at ascending rank ceil(films/2).
WITH g AS (SELECT row_number() OVER () AS rid, genres, profit, revenue, budget FROM {graded_catalog}),
     e AS (SELECT DISTINCT rid, unnest(string_split(genres, '|')) AS genre, profit, revenue, budget FROM g),
     f AS (SELECT * FROM e WHERE genre <> ''),
     r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY profit) AS rk, count(*) OVER (PARTITION BY genre) AS n FROM f)
SELECT genre, count(*) AS films, CAST(sum(profit) AS BIGINT) AS total_profit, avg(profit) AS avg_profit,
       CAST(max(CASE WHEN rk = CAST(ceil(n / 2.0) AS BIGINT) THEN profit END) AS BIGINT) AS median_profit,
       avg(CASE WHEN revenue > budget THEN 1.0 ELSE 0.0 END) AS profitable_share
FROM r GROUP BY genre
