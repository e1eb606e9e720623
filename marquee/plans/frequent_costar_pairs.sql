-- Pairs of people in the first five cast places of at least three films.
WITH c AS (SELECT DISTINCT * FROM credits),
     tops AS (SELECT movie_id, list_distinct(list_filter(list_transform(json_extract(c."cast", '$[*]')[1:5], lambda e: TRY_CAST(json_extract(e, '$.id') AS BIGINT)), lambda x: x IS NOT NULL)) AS ids
              FROM c WHERE ltrim("cast") LIKE '[%' AND json_valid("cast")),
     a AS (SELECT movie_id, unnest(ids) AS person_a, ids FROM tops),
     p AS (SELECT DISTINCT movie_id, person_a, unnest(ids) AS person_b FROM a)
SELECT person_a, person_b, count(DISTINCT movie_id) AS films FROM p WHERE person_a < person_b GROUP BY 1, 2 HAVING count(DISTINCT movie_id) >= 3
