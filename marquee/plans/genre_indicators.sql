-- Per graded row: distinct vocabulary slots of its genre tokens, and the vocabulary width.
WITH g AS (SELECT row_number() OVER () AS rid, position, movie_id, string_split(genres, '|') AS toks FROM {graded_catalog}),
     occ AS (SELECT unnest(toks) AS token FROM g),
     v AS (SELECT token, CAST(row_number() OVER (ORDER BY count(*) DESC, token COLLATE "C") - 1 AS INTEGER) AS slot FROM occ GROUP BY token),
     t AS (SELECT DISTINCT g.position, g.movie_id, v.slot FROM (SELECT position, movie_id, unnest(toks) AS token FROM g) g JOIN v USING (token))
SELECT g.position, g.movie_id, coalesce(list_sort(list(t.slot) FILTER (WHERE t.slot IS NOT NULL)), []::INTEGER[]) AS genre_slots,
       CAST((SELECT count(*) FROM v) AS INTEGER) AS width
FROM g LEFT JOIN t USING (position) GROUP BY g.position, g.movie_id
