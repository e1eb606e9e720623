-- Chart rows with title and year split and dates, running times and genres typed.
SELECT CASE WHEN regexp_full_match(title, '.* \([0-9]{4}\)') THEN regexp_extract(title, '^(.*) \(([0-9]{4})\)$', 1) ELSE title END AS chart_title,
       CASE WHEN regexp_full_match(title, '.* \([0-9]{4}\)') THEN CAST(regexp_extract(title, '^(.*) \(([0-9]{4})\)$', 2) AS INTEGER) END AS chart_year,
       CASE WHEN regexp_full_match(release_date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN CAST(TRY_STRPTIME(release_date, '%B %d, %Y') AS DATE) END AS release_date,
       CASE WHEN regexp_full_match(running_time, '[0-9]+ hr [0-9]+ min') THEN CAST(regexp_extract(running_time, '^([0-9]+) hr ([0-9]+) min$', 1) AS INTEGER) * 60 + CAST(regexp_extract(running_time, '^([0-9]+) hr ([0-9]+) min$', 2) AS INTEGER)
            WHEN regexp_full_match(running_time, '[0-9]+ hr') THEN CAST(regexp_extract(running_time, '^([0-9]+) hr$', 1) AS INTEGER) * 60 END AS runtime_minutes,
       list_transform(regexp_extract_all(genre, '''[^'']*''|"[^"]*"'), lambda q: substr(q, 2, length(q) - 2)) AS genres,
       distributor, international_sales, domestic_sales, world_sales, license
FROM top_grossing
