-- Films, credits and title metadata merged into complete rows.
WITH films AS (
  SELECT id AS movie_id, title, vote_average, revenue,
         CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}') THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS release_year,
         CASE WHEN regexp_full_match(substr(release_date, 6, 2), '[0-9]{2}') THEN CAST(substr(release_date, 6, 2) AS INTEGER) END AS release_month,
         CASE WHEN ltrim(production_companies) LIKE '[%' AND json_valid(production_companies)
              THEN regexp_replace(array_to_string(list_transform(json_extract_string(production_companies, '$[*].name'), lambda x: replace(coalesce(x, ''), '/', '')), '|'), '^\|+', '')
         END AS production_companies
  FROM movies
), people AS (
  SELECT movie_id,
         CASE WHEN ltrim(crew) LIKE '[%' AND json_valid(crew) THEN CAST(json_array_length(crew) AS INTEGER) END AS cast_number,
         CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN nullif(TRY_CAST(json_extract("cast", '$[0].gender') AS INTEGER), 0) END AS first_cast_gender,
         CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN nullif(TRY_CAST(json_extract("cast", '$[1].gender') AS INTEGER), 0) END AS second_cast_gender
  FROM credits
), meta AS (
  SELECT movie_imdb_link, split_part(movie_title, chr(160), 1) AS clean_title, genres, content_rating, budget, duration,
         cast_total_facebook_likes, imdb_score, movie_facebook_likes
  FROM movie_metadata
)
SELECT f.movie_id, m.movie_imdb_link, f.production_companies, f.title, f.vote_average, f.revenue, f.release_year, f.release_month,
       p.cast_number, p.first_cast_gender, p.second_cast_gender, m.genres, m.content_rating, m.budget, m.duration,
       m.cast_total_facebook_likes, m.imdb_score, m.movie_facebook_likes
FROM films f JOIN people p ON p.movie_id = f.movie_id JOIN meta m ON f.title = m.clean_title
WHERE f.production_companies IS NOT NULL AND f.title IS NOT NULL AND f.vote_average IS NOT NULL AND f.revenue IS NOT NULL
  AND f.release_year IS NOT NULL AND f.release_month IS NOT NULL AND p.cast_number IS NOT NULL
  AND p.first_cast_gender IS NOT NULL AND p.second_cast_gender IS NOT NULL AND m.genres IS NOT NULL
  AND m.content_rating IS NOT NULL AND m.budget IS NOT NULL AND m.duration IS NOT NULL
  AND m.cast_total_facebook_likes IS NOT NULL AND m.imdb_score IS NOT NULL AND m.movie_facebook_likes IS NOT NULL
