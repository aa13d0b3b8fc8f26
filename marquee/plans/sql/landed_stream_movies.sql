-- Movie messages with at least 21 ';' fields, by UTC day of arrival.
WITH parts AS (
    SELECT msg_partition, msg_offset, arrived_at, string_split(value, ';') AS p FROM movie_lines
)
SELECT msg_partition, msg_offset, CAST(timezone('UTC', arrived_at) AS DATE) AS ingest_date,
       p[6] AS movie_id, p[21] AS title, p[4] AS genres_text
FROM parts
WHERE coalesce(len(p), 0) >= 21
