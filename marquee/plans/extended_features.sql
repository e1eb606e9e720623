-- Extra per-row features of the graded catalogue, tied to the source rows behind each row.
WITH films AS (
  SELECT id AS movie_id, title, vote_average, popularity, revenue,
         CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}') THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS release_year,
         CASE WHEN regexp_full_match(substr(release_date, 6, 2), '[0-9]{2}') THEN CAST(substr(release_date, 6, 2) AS INTEGER) END AS release_month,
         CASE WHEN ltrim(production_companies) LIKE '[%' AND json_valid(production_companies) THEN json_extract_string(production_companies, '$[*].name') END AS companies
  FROM movies
), people AS (
  SELECT movie_id,
         CASE WHEN ltrim(crew) LIKE '[%' AND json_valid(crew) THEN CAST(json_array_length(crew) AS INTEGER) END AS cast_number,
         CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN CAST(json_array_length("cast") AS INTEGER) END AS cast_count,
         CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN nullif(TRY_CAST(json_extract("cast", '$[0].gender') AS INTEGER), 0) END AS first_cast_gender,
         CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN nullif(TRY_CAST(json_extract("cast", '$[1].gender') AS INTEGER), 0) END AS second_cast_gender
  FROM credits
), meta AS (
  SELECT movie_imdb_link, split_part(movie_title, chr(160), 1) AS clean_title, genres, content_rating, budget, duration,
         cast_total_facebook_likes, imdb_score, num_voted_users, num_user_for_reviews, movie_facebook_likes
  FROM movie_metadata
), joined AS (
  SELECT f.movie_id, m.movie_imdb_link, f.title, f.vote_average, f.popularity, f.release_year, f.release_month,
         p.cast_number, p.first_cast_gender, p.second_cast_gender, m.duration, m.genres, m.num_voted_users,
         m.cast_total_facebook_likes, m.num_user_for_reviews, m.content_rating, m.budget, m.imdb_score, f.revenue,
         p.cast_count, f.companies, m.movie_facebook_likes
  FROM films f JOIN people p ON p.movie_id = f.movie_id JOIN meta m ON f.title = m.clean_title
  WHERE f.title IS NOT NULL AND f.vote_average IS NOT NULL AND f.popularity IS NOT NULL AND f.release_year IS NOT NULL
    AND f.release_month IS NOT NULL AND p.cast_number IS NOT NULL AND p.first_cast_gender IS NOT NULL
    AND p.second_cast_gender IS NOT NULL AND m.duration IS NOT NULL AND m.genres IS NOT NULL AND m.num_voted_users IS NOT NULL
    AND m.cast_total_facebook_likes IS NOT NULL AND m.num_user_for_reviews IS NOT NULL AND m.content_rating IS NOT NULL
    AND m.budget IS NOT NULL AND m.imdb_score IS NOT NULL AND f.revenue IS NOT NULL
), typed AS (
  SELECT movie_id, movie_imdb_link, title,
         TRY_CAST(trunc(TRY_CAST(trim(vote_average) AS DECIMAL(38,18))) AS INTEGER) AS vote_average,
         TRY_CAST(trunc(TRY_CAST(trim(popularity) AS DECIMAL(38,18))) AS INTEGER) AS popularity,
         release_year, release_month, cast_number, first_cast_gender, second_cast_gender, duration, genres,
         TRY_CAST(trunc(TRY_CAST(trim(num_voted_users) AS DECIMAL(38,18))) AS INTEGER) AS num_voted_users,
         TRY_CAST(trunc(TRY_CAST(trim(cast_total_facebook_likes) AS DECIMAL(38,18))) AS INTEGER) AS cast_total_facebook_likes,
         TRY_CAST(trunc(TRY_CAST(trim(num_user_for_reviews) AS DECIMAL(38,18))) AS INTEGER) AS num_user_for_reviews,
         content_rating,
         TRY_CAST(trunc(TRY_CAST(trim(budget) AS DECIMAL(38,18))) AS BIGINT) AS budget,
         TRY_CAST(trunc(TRY_CAST(trim(imdb_score) AS DECIMAL(38,18))) AS INTEGER) AS imdb_score,
         TRY_CAST(trunc(TRY_CAST(trim(revenue) AS DECIMAL(38,18))) AS BIGINT) AS revenue,
         cast_count, cast_number AS crew_count,
         TRY_CAST(trunc(TRY_CAST(trim(duration) AS DECIMAL(38,18))) AS INTEGER) AS runtime,
         TRY_CAST(trunc(TRY_CAST(trim(movie_facebook_likes) AS DECIMAL(38,18))) AS INTEGER) AS movie_facebook_likes,
         companies, CAST(len(companies) AS INTEGER) AS company_count
  FROM joined
), kept AS (
  SELECT *, revenue - budget AS profit FROM typed
  WHERE vote_average IS NOT NULL AND popularity IS NOT NULL AND num_voted_users IS NOT NULL
    AND cast_total_facebook_likes IS NOT NULL AND num_user_for_reviews IS NOT NULL AND budget IS NOT NULL
    AND imdb_score IS NOT NULL AND revenue IS NOT NULL AND budget > 1
)
SELECT CAST(row_number() OVER (ORDER BY profit DESC, movie_id, movie_imdb_link, title, vote_average, popularity,
         release_year, release_month, cast_number, first_cast_gender, second_cast_gender, duration, genres,
         num_voted_users, cast_total_facebook_likes, num_user_for_reviews, content_rating, budget, imdb_score, revenue,
         cast_count, crew_count, runtime, movie_facebook_likes, companies, company_count) - 1 AS BIGINT) AS position,
       movie_id, cast_count, crew_count, runtime, movie_facebook_likes, companies, company_count
FROM kept
