-- Integer history entries plus the train part of the latest month's typed ratings below user 10000.
WITH typed AS (
    SELECT seq, ingest_date,
           CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS INTEGER) END AS "user",
           CASE WHEN regexp_full_match(movie_id, '[+-]?[0-9]+') THEN TRY_CAST(movie_id AS INTEGER) END AS item,
           CASE WHEN regexp_full_match(rating, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
                THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating
    FROM rating_csv
), ok AS (
    SELECT *, CASE WHEN substr(md5('12345:' || CAST("user" AS VARCHAR) || ':' || CAST(item AS VARCHAR)), 1, 4) < 'e666'
                   THEN 'train' ELSE 'test' END AS part
    FROM typed WHERE "user" IS NOT NULL AND item IS NOT NULL AND rating IS NOT NULL
)
, history_rows AS (
    SELECT CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS INTEGER) END AS "user",
           CASE WHEN regexp_full_match(h.movie_id, '[+-]?[0-9]+') THEN TRY_CAST(h.movie_id AS INTEGER) END AS item,
           h.rating AS rating
    FROM (SELECT user_id, unnest(history) AS h FROM profile_state)
)
, latest AS (SELECT strftime(max(ingest_date), '%Y-%m') AS m FROM rating_csv)
SELECT "user", item, rating FROM history_rows WHERE "user" IS NOT NULL AND item IS NOT NULL AND rating IS NOT NULL
UNION ALL
SELECT "user", item, rating FROM ok, latest
WHERE part = 'train' AND "user" < 10000 AND strftime(ingest_date, '%Y-%m') = latest.m
