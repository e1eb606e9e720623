-- Title-metadata rows with cleaned title, token lists and numbers read from text.
SELECT movie_imdb_link, split_part(movie_title, chr(160), 1) AS clean_title,
       string_split(genres, '|') AS genre_list, string_split(plot_keywords, '|') AS keyword_list,
       TRY_CAST(trunc(TRY_CAST(trim(duration) AS DECIMAL(38,18))) AS INTEGER) AS duration,
       TRY_CAST(trunc(TRY_CAST(trim(imdb_score) AS DECIMAL(38,18))) AS INTEGER) AS imdb_score,
       TRY_CAST(trunc(TRY_CAST(trim(num_voted_users) AS DECIMAL(38,18))) AS INTEGER) AS num_voted_users,
       TRY_CAST(trunc(TRY_CAST(trim(num_user_for_reviews) AS DECIMAL(38,18))) AS INTEGER) AS num_user_for_reviews,
       TRY_CAST(trunc(TRY_CAST(trim(cast_total_facebook_likes) AS DECIMAL(38,18))) AS INTEGER) AS cast_total_facebook_likes,
       TRY_CAST(trunc(TRY_CAST(trim(movie_facebook_likes) AS DECIMAL(38,18))) AS INTEGER) AS movie_facebook_likes,
       TRY_CAST(trunc(TRY_CAST(trim(budget) AS DECIMAL(38,18))) AS BIGINT) AS budget,
       TRY_CAST(trunc(TRY_CAST(trim(gross) AS DECIMAL(38,18))) AS BIGINT) AS gross,
       TRY_CAST(trunc(TRY_CAST(trim(title_year) AS DECIMAL(38,18))) AS INTEGER) AS title_year,
       content_rating
FROM movie_metadata
