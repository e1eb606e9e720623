-- Profit at the band-edge positions of the graded catalogue.
WITH g AS (SELECT * FROM {graded_catalog}), n AS (SELECT count(*) AS n, count(*) // 5 AS c FROM g)
SELECT g.position, g.profit, g.profit_grade
FROM g, n
WHERE (n.n < 5 AND g.position = 0)
   OR (n.n >= 5 AND g.position IN (0, c - 1, c + 1, 2 * c + 1, 2 * c + 2, 3 * c + 2, 3 * c + 3, 4 * c + 3, 5 * c - 1))
