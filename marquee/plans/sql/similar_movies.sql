-- Each movie's 20 most similar movies by the share of common raters.
WITH entries AS (
    SELECT user_id, unnest(history).movie_id AS movie_id FROM profile_state
), rated AS (
    SELECT DISTINCT user_id, movie_id FROM entries WHERE movie_id IS NOT NULL
), raters AS (
    SELECT movie_id, count(*) AS n FROM rated GROUP BY movie_id
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT p.movie_id, row_number() OVER (PARTITION BY p.movie_id ORDER BY p.common / (a.n + b.n - p.common) DESC, p.similar_id) AS position,
       p.similar_id, p.common, p.common / (a.n + b.n - p.common) AS similarity
FROM pairs p JOIN raters a ON a.movie_id = p.movie_id JOIN raters b ON b.movie_id = p.similar_id
QUALIFY position <= 20
