-- Distinct movies per UTC day of event time (approximate column stated as the exact count).
WITH raw AS (
    SELECT msg_partition, msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM event_msgs
), obj AS (
    SELECT msg_partition, msg_offset, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
    FROM raw
), decoded AS (
    SELECT msg_partition, msg_offset,
           o->>'$.idMovie' AS movie_id,
           o->>'$.idUser' AS user_id,
           CASE WHEN json_type(o->'$.valoration') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(o->>'$.valoration' AS DOUBLE) END AS rating,
           o->>'$.timeValoration' AS rated_at,
           o->>'$.titleMovie' AS title
    FROM obj
    WHERE o IS NOT NULL
), micros AS (
    SELECT *,
           CASE WHEN regexp_full_match(rated_at, '[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(rated_at AS DECIMAL(38, 6)) < 100000000000
                THEN CAST(TRY_CAST(rated_at AS DECIMAL(38, 6)) * 1000000 AS BIGINT) END AS us
    FROM decoded
), events AS (
    SELECT *, make_timestamp(us) AS ts, make_timestamp(us - us % 60000000) AS minute,
           make_timestamp(us - us % 3600000000) AS hour
    FROM micros
)
SELECT CAST(ts AS DATE) AS day, count(DISTINCT movie_id) AS movies, count(DISTINCT movie_id) AS exact_movies
FROM events
WHERE us IS NOT NULL AND movie_id IS NOT NULL
GROUP BY 1
