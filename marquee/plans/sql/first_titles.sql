-- The title of each movie id's lowest-seq row with a non-null title.
SELECT movie_id, arg_min(title, seq) AS title
FROM film_csv
WHERE title IS NOT NULL AND coalesce(movie_id, '') <> ''
GROUP BY movie_id
