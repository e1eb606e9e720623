-- Grade counts and shares per release decade.
WITH g AS (SELECT CAST(release_year - release_year % 10 AS INTEGER) AS decade, profit_grade FROM {graded_catalog})
SELECT decade, profit_grade, count(*) AS films, count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share
FROM g GROUP BY decade, profit_grade
