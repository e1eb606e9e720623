-- Pairs of genres in the same graded row, with lift.
WITH g AS (SELECT row_number() OVER () AS rid, genres FROM {graded_catalog}),
     t AS (SELECT DISTINCT rid, unnest(string_split(genres, '|')) AS tok FROM g),
     t2 AS (SELECT * FROM t WHERE tok <> ''),
     s AS (SELECT tok, count(*) AS films_x FROM t2 GROUP BY 1),
     p AS (SELECT a.tok AS genre_a, b.tok AS genre_b, count(*) AS films FROM t2 a JOIN t2 b ON a.rid = b.rid AND a.tok < b.tok GROUP BY 1, 2),
     n AS (SELECT count(*) AS n FROM g)
SELECT p.genre_a, p.genre_b, p.films, p.films * n.n / (sa.films_x * sb.films_x) AS lift
FROM p JOIN s sa ON sa.tok = p.genre_a JOIN s sb ON sb.tok = p.genre_b, n
