-- Rating messages split on ',' that carry a user, a movie, a time and a finite decimal rating.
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
SELECT msg_partition, msg_offset, user_id, movie_id, rating, rated_at
FROM lines
WHERE reason IS NULL
