-- Profiles after appending each user's accepted rating messages, by partition and offset.
WITH parts AS (
    SELECT msg_partition, msg_offset, string_split(value, ',') AS p FROM rating_lines
), ok AS (
    SELECT msg_partition, msg_offset, p[1] AS user_id, p[2] AS movie_id, TRY_CAST(trim(p[3]) AS DOUBLE) AS rating
    FROM parts
    WHERE coalesce(len(p), 0) >= 4 AND coalesce(p[1], '') <> '' AND coalesce(p[2], '') <> '' AND coalesce(p[4], '') <> ''
      AND regexp_full_match(p[3], '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
), new AS (
    SELECT user_id, list({'movie_id': movie_id, 'rating': rating} ORDER BY msg_partition, msg_offset) AS pairs
    FROM ok GROUP BY user_id
)
SELECT coalesce(p.user_id, n.user_id) AS user_id,
       CASE WHEN n.pairs IS NULL THEN p.history
            ELSE list_concat(coalesce(p.history, CAST([] AS STRUCT(movie_id VARCHAR, rating DOUBLE)[])), n.pairs) END AS history,
       p.recommendations
FROM profile_state p FULL JOIN new n ON p.user_id = n.user_id
