-- Each bulk rating's time as epoch seconds, floored to the UTC minute and hour.
WITH t AS (
    SELECT seq,
           CASE WHEN regexp_full_match(rated_at, '[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(rated_at AS DECIMAL(38, 6)) < 100000000000
                THEN CAST(TRY_CAST(rated_at AS DECIMAL(38, 6)) * 1000000 AS BIGINT) END AS us
    FROM rating_csv
)
SELECT seq, make_timestamp(us) AS ts, make_timestamp(us - us % 60000000) AS minute,
       make_timestamp(us - us % 3600000000) AS hour
FROM t
