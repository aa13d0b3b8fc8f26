-- Ratings that followed each month's stored lists, and those of movies among the first 20.
WITH parts AS (
    SELECT string_split(value, ',') AS p FROM rating_lines
), ratings AS (
    SELECT p[1] AS user_id, p[2] AS movie_id, TRY_CAST(trim(p[3]) AS DOUBLE) AS rating,
           make_timestamptz(CAST(TRY_CAST(p[4] AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) AS ts
    FROM parts
    WHERE coalesce(len(p), 0) >= 4 AND coalesce(p[1], '') <> '' AND coalesce(p[2], '') <> ''
      AND regexp_full_match(p[3], '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
      AND regexp_full_match(p[4], '[0-9]+(\.[0-9]+)?') AND TRY_CAST(p[4] AS DECIMAL(38, 6)) < 100000000000
), numbered AS (
    SELECT *, row_number() OVER () AS id FROM ratings
), followed AS (
    SELECT r.id, any_value(r.rating) AS rating, arg_max(l.month, [epoch_us(l.created_at), l.list_id]) AS month,
           coalesce(arg_max(coalesce(list_contains(l.movie_ids[1:20], r.movie_id), false), [epoch_us(l.created_at), l.list_id]), false) AS hit
    FROM numbered r JOIN rec_lists l ON l.user_id = r.user_id AND l.created_at <= r.ts
    GROUP BY r.id
), stats AS (
    SELECT month, count(*) AS ratings, count(*) FILTER (hit) AS hits, avg(rating) FILTER (hit) AS hit_rating, avg(rating) FILTER (NOT hit) AS other_rating
    FROM followed GROUP BY month
), lists AS (
    SELECT month, count(*) AS lists FROM rec_lists GROUP BY month
)
SELECT month, lists, coalesce(ratings, 0) AS ratings, coalesce(hits, 0) AS hits, hits / ratings AS hit_share, hit_rating, other_rating
FROM lists LEFT JOIN stats USING (month)
