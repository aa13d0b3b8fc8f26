-- Events, distinct users, mean rating and share of the month for each genre and UTC month.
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
), timed AS (
    SELECT strftime(ts, '%Y-%m') AS month, movie_id, user_id, rating FROM events WHERE us IS NOT NULL
), names AS (
    SELECT movie_id, unnest(list_distinct(list_transform(genres, lambda g: g.name))) AS genre FROM catalog_state
), months AS (
    SELECT month, count(*) AS n FROM timed GROUP BY month
)
SELECT t.month, g.genre, count(*) AS views, count(DISTINCT t.user_id) AS users, avg(t.rating) AS rating_avg, count(*) / any_value(m.n) AS share
FROM timed t LEFT JOIN names g ON g.movie_id = t.movie_id JOIN months m ON m.month = t.month
GROUP BY t.month, g.genre
