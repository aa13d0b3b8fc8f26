-- Valid bulk rating rows as JSON events, keyed by seq: ids and time as given, the rating as a
-- number, and the catalog title of the exact movie id or else the id.
WITH ok AS (
    SELECT seq, user_id, movie_id, TRY_CAST(trim(rating) AS DOUBLE) AS rating, rated_at
    FROM rating_csv
    WHERE coalesce(user_id, '') <> '' AND coalesce(movie_id, '') <> '' AND coalesce(rated_at, '') <> ''
      AND regexp_full_match(rating, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
)
SELECT o.seq,
       CAST(json_object('idMovie', o.movie_id, 'idUser', o.user_id, 'valoration', o.rating,
                        'timeValoration', o.rated_at, 'titleMovie', coalesce(c.title, o.movie_id)) AS VARCHAR) AS event
FROM ok o LEFT JOIN catalog_state c ON c.movie_id = o.movie_id
