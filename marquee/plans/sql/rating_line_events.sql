-- Accepted rating messages as JSON events: ids and time as given, the rating as a number,
-- and the catalog title of the exact movie id or else the id.
WITH parts AS (
    SELECT msg_partition, msg_offset, string_split(value, ',') AS p FROM rating_lines
), ok AS (
    SELECT msg_partition, msg_offset, p[1] AS user_id, p[2] AS movie_id, TRY_CAST(trim(p[3]) AS DOUBLE) AS rating,
           p[4] AS rated_at
    FROM parts
    WHERE coalesce(len(p), 0) >= 4 AND coalesce(p[1], '') <> '' AND coalesce(p[2], '') <> '' AND coalesce(p[4], '') <> ''
      AND regexp_full_match(p[3], '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
)
SELECT o.msg_partition, o.msg_offset,
       CAST(json_object('idMovie', o.movie_id, 'idUser', o.user_id, 'valoration', o.rating,
                        'timeValoration', o.rated_at, 'titleMovie', coalesce(c.title, o.movie_id)) AS VARCHAR) AS event
FROM ok o LEFT JOIN catalog_state c ON c.movie_id = o.movie_id
