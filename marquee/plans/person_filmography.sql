-- Per cast member: most frequent name, films, leading roles and active years.
WITH c AS (SELECT DISTINCT * FROM credits),
     e AS (SELECT movie_id, unnest(range(0, CAST(json_array_length("cast") AS BIGINT))) AS pos, "cast" FROM c
           WHERE ltrim("cast") LIKE '[%' AND json_valid("cast")),
     el AS (SELECT movie_id, pos, TRY_CAST(json_extract("cast", '$[' || pos || '].id') AS BIGINT) AS person_id,
                   json_extract_string("cast", '$[' || pos || '].name') AS name FROM e),
     f AS (SELECT id AS movie_id, CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}') THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS release_year FROM movies),
     j AS (SELECT el.*, f.release_year FROM el JOIN f USING (movie_id) WHERE person_id IS NOT NULL),
     nm AS (SELECT person_id, name, count(*) AS n FROM j WHERE name IS NOT NULL GROUP BY 1, 2),
     best AS (SELECT person_id, name FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY n DESC, name COLLATE "C") AS rk FROM nm) WHERE rk = 1)
SELECT j.person_id, b.name, count(DISTINCT j.movie_id) AS films, count(DISTINCT CASE WHEN j.pos = 0 THEN j.movie_id END) AS lead_roles,
       min(j.release_year) AS first_year, max(j.release_year) AS last_year
FROM j LEFT JOIN best b USING (person_id) GROUP BY j.person_id, b.name
