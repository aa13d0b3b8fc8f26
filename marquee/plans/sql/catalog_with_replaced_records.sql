-- Catalog rows replaced by the highest-seq film row of the same id (zero statistics); others unchanged.
WITH latest AS (
    SELECT movie_id, arg_max({'title': title}, seq).title AS title FROM film_csv WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT c.movie_id,
       CASE WHEN l.movie_id IS NULL THEN c.title ELSE l.title END AS title,
       CASE WHEN l.movie_id IS NULL THEN c.rating_count ELSE 0 END AS rating_count,
       CASE WHEN l.movie_id IS NULL THEN c.rating_sum ELSE 0.0 END AS rating_sum,
       CASE WHEN l.movie_id IS NULL THEN c.rating_avg ELSE 0.0 END AS rating_avg
FROM catalog_state c LEFT JOIN latest l ON l.movie_id = c.movie_id
