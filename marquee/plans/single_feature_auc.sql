-- ROC area of each numeric feature alone against the profit label, ties counted half.
WITH g AS (SELECT CAST(revenue > budget AS INTEGER) AS y, * FROM {graded_catalog}),
     long AS (
       SELECT y, 'vote_average' AS feature, CAST(vote_average AS DOUBLE) AS v FROM g UNION ALL
       SELECT y, 'popularity', popularity FROM g UNION ALL SELECT y, 'release_year', release_year FROM g UNION ALL
       SELECT y, 'release_month', release_month FROM g UNION ALL SELECT y, 'cast_number', cast_number FROM g UNION ALL
       SELECT y, 'first_cast_gender', first_cast_gender FROM g UNION ALL SELECT y, 'second_cast_gender', second_cast_gender FROM g UNION ALL
       SELECT y, 'num_voted_users', num_voted_users FROM g UNION ALL SELECT y, 'cast_total_facebook_likes', cast_total_facebook_likes FROM g UNION ALL
       SELECT y, 'num_user_for_reviews', num_user_for_reviews FROM g UNION ALL SELECT y, 'budget', budget FROM g UNION ALL
       SELECT y, 'imdb_score', imdb_score FROM g),
     counts AS (SELECT feature, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives FROM long GROUP BY 1),
     pairs AS (SELECT p.feature, sum(CASE WHEN p.v > n.v THEN 1.0 WHEN p.v = n.v THEN 0.5 ELSE 0.0 END) AS wins
               FROM long p JOIN long n ON p.feature = n.feature AND p.y = 1 AND n.y = 0 GROUP BY 1)
SELECT c.feature, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN pairs.wins / (c.positives * c.negatives) END AS auc
FROM counts c LEFT JOIN pairs USING (feature)
