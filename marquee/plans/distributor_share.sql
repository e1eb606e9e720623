-- Entries and share of worldwide sales per distributor, case and edge spaces ignored.
WITH d AS (SELECT DISTINCT * FROM top_grossing),
     k AS (SELECT lower(regexp_replace(distributor, '^\s+|\s+$', '', 'g')) AS distributor_key, world_sales FROM d)
SELECT distributor_key, count(*) AS entries, CAST(sum(world_sales) AS BIGINT) AS world_sales,
       sum(world_sales) / (SELECT sum(world_sales) FROM k) AS share
FROM k GROUP BY 1
