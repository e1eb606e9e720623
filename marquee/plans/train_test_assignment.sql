-- Seeded side per film id: test when the md5-derived unit number is below 0.2.
SELECT position, movie_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(movie_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS side
FROM {graded_catalog}
