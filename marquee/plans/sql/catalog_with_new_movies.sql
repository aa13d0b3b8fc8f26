-- The catalog plus, for each non-empty film id not in it, its lowest-seq row with zero statistics.
SELECT movie_id, title, rating_count, rating_sum, rating_avg FROM catalog_state
UNION ALL
SELECT movie_id, arg_min({'title': title}, seq).title, 0, 0.0, 0.0
FROM film_csv
WHERE coalesce(movie_id, '') <> '' AND movie_id NOT IN (SELECT movie_id FROM catalog_state)
GROUP BY movie_id
