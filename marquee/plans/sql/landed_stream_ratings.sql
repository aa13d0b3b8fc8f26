-- Accepted rating messages with the UTC day of arrival.
WITH parts AS (
    SELECT msg_partition, msg_offset, arrived_at, string_split(value, ',') AS p FROM rating_lines
)
SELECT msg_partition, msg_offset, CAST(timezone('UTC', arrived_at) AS DATE) AS ingest_date,
       p[1] AS user_id, p[2] AS movie_id, TRY_CAST(trim(p[3]) AS DOUBLE) AS rating, p[4] AS rated_at
FROM parts
WHERE coalesce(len(p), 0) >= 4 AND coalesce(p[1], '') <> '' AND coalesce(p[2], '') <> '' AND coalesce(p[4], '') <> ''
  AND regexp_full_match(p[3], '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
