-- Profit statistics per content rating, median at ascending rank ceil(films/2).
WITH g AS (SELECT content_rating, profit, revenue, budget FROM {graded_catalog}),
     r AS (SELECT *, row_number() OVER (PARTITION BY content_rating ORDER BY profit) AS rk, count(*) OVER (PARTITION BY content_rating) AS n FROM g)
SELECT content_rating, count(*) AS films, CAST(sum(profit) AS BIGINT) AS total_profit, avg(profit) AS avg_profit,
       CAST(max(CASE WHEN rk = CAST(ceil(n / 2.0) AS BIGINT) THEN profit END) AS BIGINT) AS median_profit,
       avg(CASE WHEN revenue > budget THEN 1.0 ELSE 0.0 END) AS profitable_share
FROM r GROUP BY content_rating
