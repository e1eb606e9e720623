-- Merged complete rows, modelling rows, band size and profitable modelling rows.
SELECT (SELECT count(*) FROM {merged_catalog}) AS merged_rows,
       count(*) AS graded_rows,
       CAST(count(*) // 5 AS BIGINT) AS band_size,
       CAST(count(*) FILTER (WHERE revenue > budget) AS BIGINT) AS profitable_rows
FROM {graded_catalog}
