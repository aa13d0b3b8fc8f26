-- Film rows as catalog records with zero statistics; genre text read as in parsed_genres.sql.
WITH t AS (
    SELECT *, CASE WHEN ltrim(genres) LIKE '[%' THEN replace(genres, '''', '"') END AS j FROM film_csv
), v AS (
    SELECT *, CASE WHEN json_valid(j) THEN j::JSON END AS js FROM t
), a AS (
    SELECT *, CASE WHEN json_type(js) = 'ARRAY' THEN js END AS arr FROM v
), e AS (
    SELECT *, CAST(json_extract(arr, '$[*]') AS JSON[]) AS elems FROM a
)
SELECT seq, movie_id, title, original_title, overview, homepage, imdb_id, original_language, poster_path,
       release_date, tagline, CAST(0 AS BIGINT) AS rating_count, 0.0::DOUBLE AS rating_sum, 0.0::DOUBLE AS rating_avg,
       CASE WHEN arr IS NULL THEN NULL
            WHEN len(elems) = 0 THEN CAST([] AS STRUCT(id VARCHAR, name VARCHAR)[])
            WHEN list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT'))
            THEN list_transform(elems, lambda x: {'id': x->>'$.id', 'name': x->>'$.name'})
       END AS genres
FROM e
