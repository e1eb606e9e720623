-- Films per release year by the recorded gender code of the first cast member.
WITH codes AS (
  SELECT DISTINCT movie_id AS id,
         coalesce(CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN TRY_CAST(json_extract("cast", '$[0].gender') AS INTEGER) END, -1) AS gender_code
  FROM credits),
     films AS (
  SELECT id, CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}') THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS release_year
  FROM movies),
     coded AS (SELECT f.release_year, c.id, c.gender_code FROM films f JOIN codes c USING (id) WHERE f.release_year IS NOT NULL),
     years AS (SELECT release_year, count(DISTINCT id) AS year_films FROM coded GROUP BY 1)
SELECT c.release_year, CAST(c.gender_code AS INTEGER) AS gender_code, count(*) AS films, count(*) / max(y.year_films) AS share
FROM coded c JOIN years y USING (release_year) GROUP BY c.release_year, c.gender_code
