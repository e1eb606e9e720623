-- Cast and crew sizes and the two top-billed genders per credits row.
SELECT movie_id,
       CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN CAST(json_array_length("cast") AS INTEGER) END AS cast_count,
       CASE WHEN ltrim(crew) LIKE '[%' AND json_valid(crew) THEN CAST(json_array_length(crew) AS INTEGER) END AS crew_count,
       CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN nullif(TRY_CAST(json_extract("cast", '$[0].gender') AS INTEGER), 0) END AS first_cast_gender,
       CASE WHEN ltrim("cast") LIKE '[%' AND json_valid("cast") THEN nullif(TRY_CAST(json_extract("cast", '$[1].gender') AS INTEGER), 0) END AS second_cast_gender
FROM credits
