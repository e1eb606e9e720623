-- Joined merge rows removed by each column's nulls, and by any null.
WITH j AS (
  SELECT * FROM (
    WITH films AS (
      SELECT id AS movie_id, title, vote_average, revenue,
             CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}') THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS release_year,
             CASE WHEN regexp_full_match(substr(release_date, 6, 2), '[0-9]{2}') THEN CAST(substr(release_date, 6, 2) AS INTEGER) END AS release_month,
             CASE WHEN ltrim(production_companies) LIKE '[%' AND json_valid(production_companies)
                  THEN regexp_replace(array_to_string(list_transform(json_extract_string(production_companies, '$[*].name'), lambda x: replace(coalesce(x, ''), '/', '')), '|'), '^\|+', '') END AS production_companies
      FROM movies),
    people AS (
      SELECT movie_id,
             CASE WHEN ltrim(crew) LIKE '[%' AND json_valid(crew) THEN CAST(json_array_length(crew) AS INTEGER) END AS cast_number,
             CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN nullif(TRY_CAST(json_extract("cast", '$[0].gender') AS INTEGER), 0) END AS first_cast_gender,
             CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN nullif(TRY_CAST(json_extract("cast", '$[1].gender') AS INTEGER), 0) END AS second_cast_gender
      FROM credits),
    meta AS (SELECT split_part(movie_title, chr(160), 1) AS clean_title, genres, content_rating, budget, duration,
                    cast_total_facebook_likes, imdb_score, movie_facebook_likes FROM movie_metadata)
    SELECT f.production_companies, f.title, f.vote_average, f.revenue, f.release_year, f.release_month, p.cast_number,
           p.first_cast_gender, p.second_cast_gender, m.genres, m.content_rating, m.budget, m.duration,
           m.cast_total_facebook_likes, m.imdb_score, m.movie_facebook_likes
    FROM films f JOIN people p ON p.movie_id = f.movie_id JOIN meta m ON f.title = m.clean_title)),
  t AS (SELECT count(*) AS joined_rows,
          count(*) FILTER (WHERE production_companies IS NULL) AS production_companies, count(*) FILTER (WHERE title IS NULL) AS title,
          count(*) FILTER (WHERE vote_average IS NULL) AS vote_average, count(*) FILTER (WHERE revenue IS NULL) AS revenue,
          count(*) FILTER (WHERE release_year IS NULL) AS release_year, count(*) FILTER (WHERE release_month IS NULL) AS release_month,
          count(*) FILTER (WHERE cast_number IS NULL) AS cast_number, count(*) FILTER (WHERE first_cast_gender IS NULL) AS first_cast_gender,
          count(*) FILTER (WHERE second_cast_gender IS NULL) AS second_cast_gender, count(*) FILTER (WHERE genres IS NULL) AS genres,
          count(*) FILTER (WHERE content_rating IS NULL) AS content_rating, count(*) FILTER (WHERE budget IS NULL) AS budget,
          count(*) FILTER (WHERE duration IS NULL) AS duration, count(*) FILTER (WHERE cast_total_facebook_likes IS NULL) AS cast_total_facebook_likes,
          count(*) FILTER (WHERE imdb_score IS NULL) AS imdb_score, count(*) FILTER (WHERE movie_facebook_likes IS NULL) AS movie_facebook_likes,
          count(*) FILTER (WHERE production_companies IS NULL OR title IS NULL OR vote_average IS NULL OR revenue IS NULL OR release_year IS NULL
                             OR release_month IS NULL OR cast_number IS NULL OR first_cast_gender IS NULL OR second_cast_gender IS NULL
                             OR genres IS NULL OR content_rating IS NULL OR budget IS NULL OR duration IS NULL OR cast_total_facebook_likes IS NULL
                             OR imdb_score IS NULL OR movie_facebook_likes IS NULL) AS any_null
        FROM j)
SELECT column_name, null_rows, joined_rows FROM t
UNPIVOT (null_rows FOR column_name IN (production_companies, title, vote_average, revenue, release_year, release_month, cast_number,
         first_cast_gender, second_cast_gender, genres, content_rating, budget, duration, cast_total_facebook_likes, imdb_score,
         movie_facebook_likes))
UNION ALL SELECT '*', any_null, joined_rows FROM t
