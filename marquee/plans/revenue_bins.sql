-- Ten $200M revenue bins from $81M, both end bins open.
WITH b AS (SELECT position, movie_id, revenue,
                  CAST(least(greatest(floor((revenue - 81000000) / 200000000) + 1, 1), 10) AS INTEGER) AS revenue_bin
           FROM {graded_catalog})
SELECT position, movie_id, revenue, revenue_bin, CAST(81000000 + 200000000 * (revenue_bin - 1) AS BIGINT) AS bin_low FROM b
