-- Each non-null stored recommendation list with ids replaced by catalog records, in stored order.
WITH ranked AS (
    SELECT user_id, unnest(recommendations) AS m, unnest(range(1, len(recommendations) + 1)) AS r
    FROM profile_state
    WHERE len(recommendations) > 0
), hits AS (
    SELECT x.user_id, x.r,
           {'movie_id': c.movie_id, 'title': c.title, 'rating_avg': c.rating_avg, 'genres': c.genres} AS movie
    FROM ranked x JOIN catalog_state c ON c.movie_id = x.m.movie_id
), lists AS (
    SELECT user_id, list(movie ORDER BY r) AS recs FROM hits GROUP BY user_id
)
SELECT p.user_id, coalesce(l.recs, CAST([] AS STRUCT(movie_id VARCHAR, title VARCHAR, rating_avg DOUBLE, genres STRUCT(id VARCHAR, name VARCHAR)[])[])) AS recommendations
FROM profile_state p LEFT JOIN lists l ON l.user_id = p.user_id
WHERE p.recommendations IS NOT NULL
