-- Release year and month from the date text, and whether it is a proper ISO date.
SELECT id,
       CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{4}') THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS release_year,
       CASE WHEN regexp_full_match(substr(release_date, 6, 2), '[0-9]{2}') THEN CAST(substr(release_date, 6, 2) AS INTEGER) END AS release_month,
       CASE WHEN release_date IS NULL THEN NULL
            ELSE regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(release_date, '%Y-%m-%d') IS NOT NULL END AS iso_date
FROM movies
