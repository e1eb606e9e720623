-- Genre tokens of the graded rows with occurrences, films and slot.
WITH rows AS (SELECT row_number() OVER () AS rid, string_split(genres, '|') AS toks FROM {graded_catalog}),
     occ AS (SELECT unnest(toks) AS token FROM rows),
     per AS (SELECT DISTINCT rid, unnest(toks) AS token FROM rows),
     o AS (SELECT token, count(*) AS occurrences FROM occ GROUP BY 1),
     f AS (SELECT token, count(*) AS films FROM per GROUP BY 1)
SELECT o.token, o.occurrences, f.films,
       CAST(row_number() OVER (ORDER BY o.occurrences DESC, o.token COLLATE "C") - 1 AS INTEGER) AS slot
FROM o JOIN f USING (token)
