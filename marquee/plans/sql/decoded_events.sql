-- Event messages that are JSON objects, decoded; text fields only when given as JSON strings.
WITH raw AS (
    SELECT msg_partition, msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM event_msgs
), obj AS (
    SELECT msg_partition, msg_offset, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
    FROM raw
), decoded AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN json_type(o->'$.idMovie') = 'VARCHAR' THEN o->>'$.idMovie' END AS movie_id,
           CASE WHEN json_type(o->'$.idUser') = 'VARCHAR' THEN o->>'$.idUser' END AS user_id,
           CASE WHEN json_type(o->'$.valoration') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(o->>'$.valoration' AS DOUBLE) END AS rating,
           CASE WHEN json_type(o->'$.timeValoration') = 'VARCHAR' THEN o->>'$.timeValoration' END AS rated_at,
           CASE WHEN json_type(o->'$.titleMovie') = 'VARCHAR' THEN o->>'$.titleMovie' END AS title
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
SELECT msg_partition, msg_offset, movie_id, user_id, rating, rated_at, title, ts
FROM events
