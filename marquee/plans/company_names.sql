-- Production company names per film, joined and as a list.
WITH c AS (SELECT id, CASE WHEN ltrim(production_companies) LIKE '[%' AND json_valid(production_companies)
                           THEN json_extract_string(production_companies, '$[*].name') END AS company_list FROM movies)
SELECT id,
       CASE WHEN company_list IS NOT NULL THEN regexp_replace(array_to_string(list_transform(company_list, lambda x: coalesce(x, '')), '|'), '^\|+', '') END AS companies,
       company_list, CAST(len(company_list) AS INTEGER) AS company_count
FROM c
