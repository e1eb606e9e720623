-- Exact quartiles (value at ascending rank max(1, ceil(p*n))) and scale of every feature slot.
WITH g AS (SELECT row_number() OVER () AS rid, * FROM {graded_catalog}),
     ratings AS (SELECT content_rating, row_number() OVER (ORDER BY count(*) DESC, content_rating COLLATE "C") - 1 AS idx, count(*) OVER () AS k
                 FROM g GROUP BY content_rating),
     vocab AS (SELECT token, row_number() OVER (ORDER BY count(*) DESC, token COLLATE "C") - 1 AS idx
               FROM (SELECT unnest(string_split(genres, '|')) AS token FROM g) GROUP BY token),
     nums AS (
       SELECT 0 AS slot, 'vote_average' AS feature, rid, CAST(vote_average AS DOUBLE) AS v FROM g UNION ALL
       SELECT 1, 'popularity', rid, popularity FROM g UNION ALL SELECT 2, 'release_year', rid, release_year FROM g UNION ALL
       SELECT 3, 'release_month', rid, release_month FROM g UNION ALL SELECT 4, 'cast_number', rid, cast_number FROM g UNION ALL
       SELECT 5, 'first_cast_gender', rid, first_cast_gender FROM g UNION ALL SELECT 6, 'second_cast_gender', rid, second_cast_gender FROM g UNION ALL
       SELECT 7, 'num_voted_users', rid, num_voted_users FROM g UNION ALL SELECT 8, 'cast_total_facebook_likes', rid, cast_total_facebook_likes FROM g UNION ALL
       SELECT 9, 'num_user_for_reviews', rid, num_user_for_reviews FROM g UNION ALL SELECT 10, 'budget', rid, budget FROM g UNION ALL
       SELECT 11, 'imdb_score', rid, imdb_score FROM g),
     onehot AS (SELECT CAST(12 + r.idx AS INTEGER) AS slot, 'content_rating=' || r.content_rating AS feature, g.rid,
                       CASE WHEN g.content_rating = r.content_rating THEN 1.0 ELSE 0.0 END AS v
                FROM g, ratings r WHERE r.idx < r.k - 1),
     multi AS (SELECT CAST(12 + (SELECT count(*) - 1 FROM ratings) + v.idx AS INTEGER) AS slot, 'genres=' || v.token AS feature, g.rid,
                      CASE WHEN list_contains(string_split(g.genres, '|'), v.token) THEN 1.0 ELSE 0.0 END AS v
               FROM g, vocab v),
     allv AS (SELECT * FROM nums UNION ALL SELECT * FROM onehot UNION ALL SELECT * FROM multi),
     ranked AS (SELECT slot, feature, v, row_number() OVER (PARTITION BY slot ORDER BY v) AS rk, count(*) OVER (PARTITION BY slot) AS n FROM allv),
     q AS (SELECT slot, feature,
                  max(CASE WHEN rk = greatest(1, CAST(ceil(0.25 * n) AS BIGINT)) THEN v END) AS q1,
                  max(CASE WHEN rk = greatest(1, CAST(ceil(0.75 * n) AS BIGINT)) THEN v END) AS q3
           FROM ranked GROUP BY slot, feature)
SELECT CAST(slot AS INTEGER) AS slot, feature, q1, q3, CASE WHEN q3 = q1 THEN 0.0 ELSE 1.0 / (q3 - q1) END AS scale FROM q
