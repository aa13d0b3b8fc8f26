-- Each distinct bulk-rating movie id with its catalog title and count when found.
SELECT r.movie_id, c.movie_id IS NOT NULL AS found, c.title, c.rating_count
FROM (SELECT DISTINCT movie_id FROM rating_csv WHERE movie_id IS NOT NULL) r
LEFT JOIN catalog_state c ON c.movie_id = r.movie_id
