-- Rule-violation counts per source table.
WITH m AS (SELECT * FROM movies), c AS (SELECT * FROM credits), x AS (SELECT * FROM movie_metadata),
     xd AS (SELECT DISTINCT * FROM x),
     links AS (SELECT movie_imdb_link FROM xd GROUP BY 1 HAVING count(*) > 1)
SELECT 'movies' AS table_name, 'release_date_not_iso' AS rule,
       count(*) FILTER (WHERE release_date IS NULL OR NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_STRPTIME(release_date, '%Y-%m-%d') IS NULL) AS bad_rows,
       count(*) AS total_rows FROM m
UNION ALL SELECT 'movies', 'revenue_unknown', count(*) FILTER (WHERE revenue IS NULL OR revenue = '0'), count(*) FROM m
UNION ALL SELECT 'movies', 'companies_invalid', count(*) FILTER (WHERE production_companies IS NULL OR NOT (ltrim(production_companies) LIKE '[%' AND json_valid(production_companies))), count(*) FROM m
UNION ALL SELECT 'movies', 'title_edge_space', count(*) FILTER (WHERE title <> regexp_replace(title, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), count(*) FROM m
UNION ALL SELECT 'credits', 'cast_invalid', count(*) FILTER (WHERE NOT (ltrim("cast") LIKE '[%' AND json_valid("cast"))), count(*) FROM c
UNION ALL SELECT 'credits', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c)), count(*) FROM c
UNION ALL SELECT 'credits', 'unknown_movie', count(*) FILTER (WHERE movie_id NOT IN (SELECT id FROM m)), count(*) FROM c
UNION ALL SELECT 'movie_metadata', 'budget_unreadable', count(*) FILTER (WHERE TRY_CAST(trim(budget) AS BIGINT) IS NULL), count(*) FROM x
UNION ALL SELECT 'movie_metadata', 'repeated_row', count(*) - (SELECT count(*) FROM xd), count(*) FROM x
UNION ALL SELECT 'movie_metadata', 'link_repeated', count(*) FILTER (WHERE movie_imdb_link IN (SELECT movie_imdb_link FROM links)), count(*) FROM x
