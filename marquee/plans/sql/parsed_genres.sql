-- Each film row's genre text read as a JSON array of {id, name} objects; single quotes are
-- taken as double quotes (no genre name here holds a quote); anything else gives null.
WITH t AS (
    SELECT seq, CASE WHEN ltrim(genres) LIKE '[%' THEN replace(genres, '''', '"') END AS j FROM film_csv
), v AS (
    SELECT seq, CASE WHEN json_valid(j) THEN j::JSON END AS js FROM t
), a AS (
    SELECT seq, CASE WHEN json_type(js) = 'ARRAY' THEN js END AS arr FROM v
), e AS (
    SELECT seq, arr, CAST(json_extract(arr, '$[*]') AS JSON[]) AS elems FROM a
)
SELECT seq,
       CASE WHEN arr IS NULL THEN NULL
            WHEN len(elems) = 0 THEN CAST([] AS STRUCT(id VARCHAR, name VARCHAR)[])
            WHEN list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT'))
            THEN list_transform(elems, lambda x: {'id': x->>'$.id', 'name': x->>'$.name'})
       END AS genres
FROM e
