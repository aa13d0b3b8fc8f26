-- Profiles after appending the valid ratings of the latest ingest day: bulk rows by seq, then messages by partition and offset.
WITH d AS (
    SELECT max(ingest_date) AS day FROM rating_csv
), lines AS (
    SELECT msg_partition, msg_offset, string_split(value, ',') AS p
    FROM rating_lines, d WHERE CAST(timezone('UTC', arrived_at) AS DATE) = d.day
), arrived AS (
    SELECT [0, seq, 0] AS place, user_id, movie_id, rating, rated_at FROM rating_csv, d WHERE ingest_date = d.day
    UNION ALL
    SELECT [1, msg_partition, msg_offset], p[1], p[2], p[3], p[4] FROM lines WHERE coalesce(len(p), 0) >= 4
), new AS (
    SELECT user_id, list({'movie_id': movie_id, 'rating': TRY_CAST(trim(rating) AS DOUBLE)} ORDER BY place) AS pairs
    FROM arrived
    WHERE coalesce(user_id, '') <> '' AND coalesce(movie_id, '') <> '' AND coalesce(rated_at, '') <> ''
      AND regexp_full_match(rating, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
    GROUP BY user_id
)
SELECT coalesce(p.user_id, n.user_id) AS user_id,
       CASE WHEN n.pairs IS NULL THEN coalesce(p.history, CAST([] AS STRUCT(movie_id VARCHAR, rating DOUBLE)[]))
            ELSE list_concat(coalesce(p.history, CAST([] AS STRUCT(movie_id VARCHAR, rating DOUBLE)[])), n.pairs) END AS history,
       p.recommendations
FROM profile_state p FULL JOIN new n ON p.user_id = n.user_id
