-- Catalog movies with plain 32-bit integer ids, with title and genre label defaults.
SELECT TRY_CAST(movie_id AS INTEGER) AS item,
       CASE WHEN coalesce(title, '') = '' THEN 's/t' ELSE title END AS title,
       CASE WHEN genres IS NULL OR len(genres) = 0 THEN 's/g'
            ELSE array_to_string(list_transform(genres, lambda x: coalesce(x.name, 'null') || ' '), '') END AS genre_label
FROM catalog_state
WHERE regexp_full_match(movie_id, '[+-]?[0-9]+') AND TRY_CAST(movie_id AS INTEGER) IS NOT NULL
