-- Seeded side per chart entry, from the digest of its whole content.
SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || sha256(
           coalesce('v' || length(CAST(title AS VARCHAR)) || ':' || title, 'n') ||
           coalesce('v' || length(CAST(movie_info AS VARCHAR)) || ':' || movie_info, 'n') ||
           coalesce('v' || length(CAST(distributor AS VARCHAR)) || ':' || distributor, 'n') ||
           coalesce('v' || length(CAST(release_date AS VARCHAR)) || ':' || release_date, 'n') ||
           coalesce('v' || length(CAST(international_sales AS VARCHAR)) || ':' || international_sales, 'n') ||
           coalesce('v' || length(CAST(domestic_sales AS VARCHAR)) || ':' || domestic_sales, 'n') ||
           coalesce('v' || length(CAST(world_sales AS VARCHAR)) || ':' || world_sales, 'n') ||
           coalesce('v' || length(CAST(genre AS VARCHAR)) || ':' || genre, 'n') ||
           coalesce('v' || length(CAST(running_time AS VARCHAR)) || ':' || running_time, 'n') ||
           coalesce('v' || length(CAST(license AS VARCHAR)) || ':' || license, 'n'))), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS side
FROM top_grossing
