-- The catalog plus every film row with a non-empty id, unchecked, with zero statistics.
SELECT movie_id, title, rating_count, rating_sum, rating_avg FROM catalog_state
UNION ALL
SELECT movie_id, title, 0, 0.0, 0.0 FROM film_csv WHERE coalesce(movie_id, '') <> ''
