-- Users of each monthly cohort who rated again, by months since their first rating.
WITH parts AS (
    SELECT string_split(value, ',') AS p FROM rating_lines
), ratings AS (
    SELECT user_id, movie_id, rating, rated_at FROM rating_csv
    UNION ALL
    SELECT p[1], p[2], p[3], p[4] FROM parts WHERE len(p) >= 4
), months AS (
    SELECT DISTINCT user_id, date_trunc('month', make_timestamp(CAST(string_split(rated_at, '.')[1] AS BIGINT) * 1000000)) AS month
    FROM ratings
    WHERE user_id <> '' AND movie_id <> '' AND regexp_full_match(rating, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
      AND regexp_full_match(rated_at, '[0-9]+(\.[0-9]+)?')
      AND TRY_CAST(rated_at AS DECIMAL(38, 6)) >= 100000000 AND TRY_CAST(rated_at AS DECIMAL(38, 6)) < 100000000000
), firsts AS (
    SELECT user_id, min(month) AS first FROM months GROUP BY user_id
), sizes AS (
    SELECT first, count(*) AS users FROM firsts GROUP BY first
)
SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', first, month) AS months_after, users, count(*) AS active, count(*) / users AS share
FROM months JOIN firsts USING (user_id) JOIN sizes USING (first)
GROUP BY first, month, users
