-- Each catalog movie's genre names, each followed by a space.
SELECT movie_id,
       CASE WHEN genres IS NULL THEN NULL
            ELSE coalesce(array_to_string(list_transform(genres, lambda x: coalesce(x.name, 'null') || ' '), ''), '') END AS label
FROM catalog_state
