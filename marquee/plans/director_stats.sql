-- Per director over one metadata row per link: titles, mean score, total gross and years.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_imdb_link ORDER BY TRY_CAST(trim(num_voted_users) AS BIGINT) DESC NULLS LAST,
         imdb_score DESC NULLS LAST, movie_title DESC NULLS LAST, color DESC NULLS LAST, director_name DESC NULLS LAST,
         num_critic_for_reviews DESC NULLS LAST, duration DESC NULLS LAST, director_facebook_likes DESC NULLS LAST,
         actor_3_facebook_likes DESC NULLS LAST, actor_2_name DESC NULLS LAST, actor_1_facebook_likes DESC NULLS LAST,
         gross DESC NULLS LAST, genres DESC NULLS LAST, actor_1_name DESC NULLS LAST, num_voted_users DESC NULLS LAST,
         cast_total_facebook_likes DESC NULLS LAST, actor_3_name DESC NULLS LAST, facenumber_in_poster DESC NULLS LAST,
         plot_keywords DESC NULLS LAST, num_user_for_reviews DESC NULLS LAST, language DESC NULLS LAST, country DESC NULLS LAST,
         content_rating DESC NULLS LAST, budget DESC NULLS LAST, title_year DESC NULLS LAST, actor_2_facebook_likes DESC NULLS LAST,
         aspect_ratio DESC NULLS LAST, movie_facebook_likes DESC NULLS LAST) AS rk
  FROM movie_metadata),
     snap AS (SELECT * FROM ranked WHERE rk = 1 AND director_name IS NOT NULL)
SELECT director_name, count(*) AS titles, avg(TRY_CAST(trim(imdb_score) AS DOUBLE)) AS avg_imdb_score,
       CAST(coalesce(sum(TRY_CAST(trunc(TRY_CAST(trim(gross) AS DECIMAL(38,18))) AS BIGINT)), 0) AS BIGINT) AS total_gross,
       min(TRY_CAST(trunc(TRY_CAST(trim(title_year) AS DECIMAL(38,18))) AS INTEGER)) AS first_year,
       max(TRY_CAST(trunc(TRY_CAST(trim(title_year) AS DECIMAL(38,18))) AS INTEGER)) AS last_year
FROM snap GROUP BY director_name
