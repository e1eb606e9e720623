-- Per film: exact and case/space-folded title matches in the metadata.
WITH meta AS (SELECT split_part(movie_title, chr(160), 1) AS clean_title FROM movie_metadata),
     exact AS (SELECT clean_title, count(*) AS n FROM meta GROUP BY 1),
     folded AS (SELECT lower(regexp_replace(clean_title, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS f, count(*) AS n FROM meta GROUP BY 1),
     films AS (SELECT id, title, lower(regexp_replace(title, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS f FROM movies),
     j AS (SELECT films.id, films.title, coalesce(exact.n, 0) AS exact_matches, coalesce(folded.n, 0) AS folded_matches
           FROM films LEFT JOIN exact ON films.title = exact.clean_title LEFT JOIN folded ON films.f = folded.f)
SELECT id, title, exact_matches, folded_matches,
       CASE WHEN exact_matches > 0 THEN 'exact' WHEN folded_matches > 0 THEN 'folded_only' ELSE 'none' END AS status
FROM j
