-- The 1000 movies with the most valid bulk and streamed ratings timed in the default interval.
WITH csv AS (
    SELECT movie_id, rated_at FROM rating_csv
    WHERE coalesce(user_id, '') <> '' AND coalesce(movie_id, '') <> '' AND coalesce(rated_at, '') <> ''
      AND regexp_full_match(rating, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
), parts AS (
    SELECT string_split(value, ',') AS p FROM rating_lines
), lines AS (
    SELECT p[2] AS movie_id, p[4] AS rated_at FROM parts
    WHERE coalesce(len(p), 0) >= 4 AND coalesce(p[1], '') <> '' AND coalesce(p[2], '') <> '' AND coalesce(p[4], '') <> ''
      AND regexp_full_match(p[3], '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
), timed AS (
    SELECT movie_id,
           CASE WHEN regexp_full_match(rated_at, '[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(rated_at AS DECIMAL(38, 6)) < 100000000000
                THEN CAST(TRY_CAST(rated_at AS DECIMAL(38, 6)) * 1000000 AS BIGINT) END AS us
    FROM (SELECT * FROM csv UNION ALL SELECT * FROM lines)
)
SELECT movie_id, count(*) AS views
FROM timed
WHERE us IS NOT NULL
  AND make_timestamp(us - us % 60000000) >= TIMESTAMP '2008-03-02 11:00:00'
  AND make_timestamp(us - us % 60000000) < TIMESTAMP '2017-03-02 11:30:00'
GROUP BY movie_id
ORDER BY views DESC, movie_id
LIMIT 1000
