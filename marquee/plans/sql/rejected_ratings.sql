-- Bulk rating rows and rating messages that cannot become ratings, with the first reason.
WITH parts AS (
    SELECT msg_partition, msg_offset, arrived_at, value, string_split(value, ',') AS p
    FROM rating_lines
), fields AS (
    SELECT msg_partition, msg_offset, arrived_at, value, coalesce(len(p), 0) AS n,
           p[1] AS user_id, p[2] AS movie_id, p[3] AS rating_text, p[4] AS rated_at
    FROM parts
), lines AS (
    SELECT *,
           CASE WHEN n < 4 THEN 'too_short'
                WHEN coalesce(user_id, '') = '' THEN 'no_user'
                WHEN coalesce(movie_id, '') = '' THEN 'no_movie'
                WHEN coalesce(rated_at, '') = '' THEN 'no_time'
                WHEN NOT coalesce(regexp_full_match(rating_text, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*'), false)
                THEN 'bad_rating' END AS reason,
           TRY_CAST(trim(rating_text) AS DOUBLE) AS rating
    FROM fields
)
, csv AS (
    SELECT *,
           CASE WHEN coalesce(user_id, '') = '' THEN 'no_user'
                WHEN coalesce(movie_id, '') = '' THEN 'no_movie'
                WHEN coalesce(rated_at, '') = '' THEN 'no_time'
                WHEN NOT coalesce(regexp_full_match(rating, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*'), false)
                THEN 'bad_rating' END AS reason,
           TRY_CAST(trim(rating) AS DOUBLE) AS rating_value
    FROM rating_csv
)
SELECT 'csv' AS source, CAST(seq AS VARCHAR) AS ref,
       concat_ws(',', coalesce(user_id, ''), coalesce(movie_id, ''), coalesce(rating, ''), coalesce(rated_at, '')) AS raw,
       reason
FROM csv WHERE reason IS NOT NULL
UNION ALL
SELECT 'stream', CAST(msg_partition AS VARCHAR) || ':' || CAST(msg_offset AS VARCHAR), value, reason
FROM lines WHERE reason IS NOT NULL
