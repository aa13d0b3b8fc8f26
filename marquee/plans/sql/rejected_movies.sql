-- Movie rows without an id and movie messages that are too short or have no id.
SELECT 'csv' AS source, CAST(seq AS VARCHAR) AS ref, 'no_id' AS reason
FROM film_csv WHERE coalesce(movie_id, '') = ''
UNION ALL
SELECT 'stream', CAST(msg_partition AS VARCHAR) || ':' || CAST(msg_offset AS VARCHAR),
       CASE WHEN coalesce(len(string_split(value, ';')), 0) < 21 THEN 'too_short' ELSE 'no_id' END
FROM movie_lines
WHERE coalesce(len(string_split(value, ';')), 0) < 21 OR coalesce(string_split(value, ';')[6], '') = ''
