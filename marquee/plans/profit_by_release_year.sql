-- Yearly budget, revenue and profit totals with mean ratings.
SELECT release_year, count(*) AS films, CAST(sum(budget) AS BIGINT) AS total_budget,
       CAST(sum(revenue) AS BIGINT) AS total_revenue, CAST(sum(profit) AS BIGINT) AS total_profit,
       avg(vote_average) AS avg_vote_average, avg(imdb_score) AS avg_imdb_score
FROM {graded_catalog} GROUP BY release_year
