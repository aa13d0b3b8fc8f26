-- Texts of each movie's last landed record that differ from the record the catalog keeps.
WITH parts AS (
    SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, msg_partition, msg_offset, string_split(value, ';') AS p FROM movie_lines
), landed AS (
    SELECT ingest_date AS day, [0, seq, 0] AS place, movie_id,
           [title, original_title, overview, homepage, imdb_id, original_language, poster_path, release_date, tagline] AS texts
    FROM film_csv
    UNION ALL
    SELECT day, [1, msg_partition, msg_offset], p[6], [p[21], p[9], p[10], p[5], p[7], p[8], p[12], p[15], p[20]]
    FROM parts WHERE coalesce(len(p), 0) >= 21
), ends AS (
    SELECT movie_id, arg_min(texts, {'d': day, 'p': place}) AS first, arg_max({'day': day, 'texts': texts}, {'d': day, 'p': place}) AS last
    FROM landed WHERE coalesce(movie_id, '') <> '' GROUP BY movie_id
), both_records AS (
    SELECT e.movie_id, e.last.day AS landed_on, e.last.texts AS latest,
           CASE WHEN c.movie_id IS NULL THEN e.first
                ELSE [c.title, c.original_title, c.overview, c.homepage, c.imdb_id, c.original_language, c.poster_path, c.release_date, c.tagline] END AS kept
    FROM ends e LEFT JOIN catalog_state c ON c.movie_id = e.movie_id
), fields AS (
    SELECT movie_id, landed_on, unnest(['title', 'original_title', 'overview', 'homepage', 'imdb_id', 'original_language', 'poster_path', 'release_date', 'tagline']) AS field,
           nullif(unnest(kept), '') AS kept, nullif(unnest(latest), '') AS latest
    FROM both_records
)
SELECT movie_id, field, kept, latest, landed_on FROM fields WHERE kept IS DISTINCT FROM latest
