-- Top 50 production companies by total profit of their graded rows.
WITH g AS (SELECT * FROM {graded_catalog}),
     c AS (SELECT id AS movie_id,
                  CASE WHEN ltrim(production_companies) LIKE '[%' AND json_valid(production_companies)
                       THEN list_distinct(list_filter(json_extract_string(production_companies, '$[*].name'), lambda x: x IS NOT NULL AND x <> '')) END AS names
           FROM movies),
     e AS (SELECT unnest(c.names) AS company, g.profit FROM g JOIN c USING (movie_id)),
     t AS (SELECT company, count(*) AS films, CAST(sum(profit) AS BIGINT) AS total_profit, avg(profit) AS avg_profit FROM e GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY total_profit DESC, company COLLATE "C") AS rk FROM t)
SELECT CAST(rk AS INTEGER) AS rank, company, films, total_profit, avg_profit FROM r WHERE rk <= 50
