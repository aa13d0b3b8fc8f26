-- The latest rating of each movie by each user, and how many times it was rated.
WITH parts AS (
    SELECT string_split(value, ',') AS p, msg_partition, msg_offset FROM rating_lines
), ratings AS (
    SELECT user_id, movie_id, rating, rated_at, 0 AS streamed, seq AS place, 0 AS place_offset FROM rating_csv
    UNION ALL
    SELECT p[1], p[2], p[3], p[4], 1, msg_partition, msg_offset FROM parts WHERE len(p) >= 4
), typed AS (
    SELECT user_id, movie_id, TRY_CAST(trim(rating) AS DOUBLE) AS rating, rated_at, TRY_CAST(rated_at AS DECIMAL(38, 9)) AS t, streamed, place, place_offset
    FROM ratings
    WHERE user_id <> '' AND movie_id <> '' AND regexp_full_match(rating, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
      AND regexp_full_match(rated_at, '[0-9]+(\.[0-9]+)?')
)
SELECT user_id, movie_id, arg_max(rating, (t, streamed, place, place_offset)) AS rating,
       arg_max(rated_at, (t, streamed, place, place_offset)) AS rated_at, count(DISTINCT t) AS times
FROM typed WHERE t < 100000000000
GROUP BY user_id, movie_id
