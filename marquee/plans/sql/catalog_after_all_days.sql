-- The catalog after the daily job of every day in order: a new movie joins on the day of its
-- first row, and a rating counts when its movie is in the catalog on the rating's day.
WITH csv_r AS (
    SELECT ingest_date AS day, movie_id, TRY_CAST(trim(rating) AS DOUBLE) AS rating FROM rating_csv
    WHERE coalesce(user_id, '') <> '' AND coalesce(movie_id, '') <> '' AND coalesce(rated_at, '') <> ''
      AND regexp_full_match(rating, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
), rparts AS (
    SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, string_split(value, ',') AS p FROM rating_lines
), line_r AS (
    SELECT day, p[2] AS movie_id, TRY_CAST(trim(p[3]) AS DOUBLE) AS rating FROM rparts
    WHERE coalesce(len(p), 0) >= 4 AND coalesce(p[1], '') <> '' AND coalesce(p[2], '') <> '' AND coalesce(p[4], '') <> ''
      AND regexp_full_match(p[3], '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
), all_r AS (
    SELECT * FROM csv_r UNION ALL SELECT * FROM line_r
), mparts AS (
    SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, msg_partition, msg_offset, string_split(value, ';') AS p
    FROM movie_lines
), all_m AS (
    SELECT ingest_date AS day, [0, seq, 0, 0] AS k, movie_id, title FROM film_csv
    UNION ALL
    SELECT day, [1, 0, msg_partition, msg_offset], p[6], p[21] FROM mparts WHERE coalesce(len(p), 0) >= 21
), fresh AS (
    SELECT movie_id, arg_min({'title': title, 'day': day}, [epoch(day)::BIGINT] || k) AS first
    FROM all_m
    WHERE coalesce(movie_id, '') <> '' AND movie_id NOT IN (SELECT movie_id FROM catalog_state)
    GROUP BY movie_id
), cat AS (
    SELECT movie_id, title, rating_count, rating_sum, rating_avg, NULL::DATE AS first_day FROM catalog_state
    UNION ALL
    SELECT movie_id, first.title, 0, 0.0, 0.0, first.day FROM fresh
), delta AS (
    SELECT c.movie_id, count(*) AS n, sum(r.rating) AS s
    FROM all_r r JOIN cat c ON c.movie_id = r.movie_id
    WHERE c.first_day IS NULL OR r.day >= c.first_day
    GROUP BY c.movie_id
)
SELECT c.movie_id, c.title,
       CASE WHEN x.n IS NULL THEN c.rating_count ELSE c.rating_count + x.n END AS rating_count,
       CASE WHEN x.n IS NULL THEN c.rating_sum ELSE c.rating_sum + x.s END AS rating_sum,
       CASE WHEN x.n IS NULL THEN c.rating_avg
            WHEN c.rating_count + x.n > 0 THEN (c.rating_sum + x.s) / (c.rating_count + x.n) ELSE 0.0 END AS rating_avg
FROM cat c LEFT JOIN delta x ON x.movie_id = c.movie_id
