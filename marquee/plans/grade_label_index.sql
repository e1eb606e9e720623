-- Grade counts and their frequency-ordered label index.
WITH c AS (SELECT profit_grade, count(*) AS films FROM {graded_catalog} GROUP BY 1)
SELECT profit_grade, films, CAST(row_number() OVER (ORDER BY films DESC, profit_grade) - 1 AS DOUBLE) AS label_index FROM c
