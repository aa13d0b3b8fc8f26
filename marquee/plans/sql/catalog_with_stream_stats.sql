-- Catalog statistics after adding the count and sum of accepted rating messages per movie.
WITH parts AS (
    SELECT string_split(value, ',') AS p FROM rating_lines
), ok AS (
    SELECT p[2] AS movie_id, TRY_CAST(trim(p[3]) AS DOUBLE) AS rating
    FROM parts
    WHERE coalesce(len(p), 0) >= 4 AND coalesce(p[1], '') <> '' AND coalesce(p[2], '') <> ''
      AND coalesce(p[4], '') <> ''
      AND regexp_full_match(p[3], '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
), delta AS (
    SELECT movie_id, count(*) AS n, sum(rating) AS s FROM ok GROUP BY movie_id
)
SELECT c.movie_id,
       CASE WHEN d.n IS NULL THEN c.rating_count ELSE c.rating_count + d.n END AS rating_count,
       CASE WHEN d.n IS NULL THEN c.rating_sum ELSE c.rating_sum + d.s END AS rating_sum,
       CASE WHEN d.n IS NULL THEN c.rating_avg
            WHEN c.rating_count + d.n > 0 THEN (c.rating_sum + d.s) / (c.rating_count + d.n)
            ELSE 0.0 END AS rating_avg
FROM catalog_state c LEFT JOIN delta d ON d.movie_id = c.movie_id
