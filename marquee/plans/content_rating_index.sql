-- Content ratings with films, frequency index and one-hot slot.
WITH c AS (SELECT content_rating, count(*) AS films FROM {graded_catalog} GROUP BY 1),
     r AS (SELECT *, CAST(row_number() OVER (ORDER BY films DESC, content_rating COLLATE "C") - 1 AS INTEGER) AS category_index,
                  count(*) OVER () AS k FROM c)
SELECT content_rating, films, category_index, CASE WHEN category_index < k - 1 THEN category_index END AS one_hot_slot FROM r
