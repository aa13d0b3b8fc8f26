-- The 1000 most viewed movies of each UTC month, with their positions in the calendar month before.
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
           o->>'$.timeValoration' AS rated_at,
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
), views AS (
    SELECT date_trunc('month', ts) AS m, movie_id, count(*) AS views FROM events WHERE us IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL
), charts AS (
    SELECT *, row_number() OVER (PARTITION BY m ORDER BY views DESC, movie_id) AS position FROM views QUALIFY position <= 1000
)
SELECT strftime(c.m, '%Y-%m') AS month, c.position, c.movie_id, c.views, p.position AS previous
FROM charts c LEFT JOIN charts p ON p.movie_id = c.movie_id AND p.m = c.m - INTERVAL 1 MONTH
