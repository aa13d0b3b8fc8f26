-- Movie messages with at least 21 ';' fields as catalog records; genre text (field 3) read as in parsed_genres.sql.
WITH s AS (
    SELECT msg_partition, msg_offset, string_split(value, ';') AS p FROM movie_lines
), t AS (
    SELECT *, CASE WHEN ltrim(p[4]) LIKE '[%' THEN replace(p[4], '''', '"') END AS j
    FROM s WHERE coalesce(len(p), 0) >= 21
), v AS (
    SELECT *, CASE WHEN json_valid(j) THEN j::JSON END AS js FROM t
), a AS (
    SELECT *, CASE WHEN json_type(js) = 'ARRAY' THEN js END AS arr FROM v
), e AS (
    SELECT *, CAST(json_extract(arr, '$[*]') AS JSON[]) AS elems FROM a
)
SELECT msg_partition, msg_offset, p[6] AS movie_id, p[21] AS title, p[9] AS original_title, p[10] AS overview,
       p[5] AS homepage, p[7] AS imdb_id, p[8] AS original_language, p[12] AS poster_path, p[15] AS release_date,
       p[20] AS tagline, CAST(0 AS BIGINT) AS rating_count, 0.0::DOUBLE AS rating_sum, 0.0::DOUBLE AS rating_avg,
       CASE WHEN arr IS NULL THEN NULL
            WHEN len(elems) = 0 THEN CAST([] AS STRUCT(id VARCHAR, name VARCHAR)[])
            WHEN list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT'))
            THEN list_transform(elems, lambda x: {'id': x->>'$.id', 'name': x->>'$.name'})
       END AS genres
FROM e
