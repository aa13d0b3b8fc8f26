-- Count and sum of each day's valid bulk ratings per movie.
WITH csv AS (
    SELECT *,
           CASE WHEN coalesce(user_id, '') = '' THEN 'no_user'
                WHEN coalesce(movie_id, '') = '' THEN 'no_movie'
                WHEN coalesce(rated_at, '') = '' THEN 'no_time'
                WHEN NOT coalesce(regexp_full_match(rating, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*'), false)
                THEN 'bad_rating' END AS reason,
           TRY_CAST(trim(rating) AS DOUBLE) AS rating_value
    FROM rating_csv
)
SELECT ingest_date, movie_id, count(*) AS ratings, sum(rating_value) AS rating_sum
FROM csv WHERE reason IS NULL
GROUP BY ingest_date, movie_id
