-- Earlier films of each film's two leading cast members, and the mean profit of those.
WITH films AS (SELECT id AS movie_id, min({'release_date': release_date, 'profit': revenue - budget}) AS film FROM {movies_typed} GROUP BY 1),
     lists AS (SELECT movie_id, "cast" AS people, unnest(range(0, CAST(json_array_length("cast") AS BIGINT))) AS place FROM credits
               WHERE ltrim("cast") LIKE '[%' AND json_valid("cast")),
     roles AS (SELECT movie_id, TRY_CAST(json_extract(people, '$[' || place || '].id') AS BIGINT) AS person_id, min(place) < 2 AS leads
               FROM lists GROUP BY 1, 2 HAVING person_id IS NOT NULL),
     known AS (SELECT movie_id, person_id, leads, film.release_date AS release_date, film.profit AS profit FROM roles JOIN films USING (movie_id))
SELECT a.movie_id, a.person_id, count(b.movie_id) AS earlier_films, count(b.profit) AS known_profits, avg(b.profit) AS mean_profit
FROM known a LEFT JOIN known b ON b.person_id = a.person_id AND b.release_date < a.release_date
WHERE a.leads GROUP BY 1, 2
