-- Each landing day as yyyy/MM/dd, and the day before.
SELECT DISTINCT ingest_date, strftime(ingest_date, '%Y/%m/%d') AS day_key,
       strftime(ingest_date - INTERVAL 1 DAY, '%Y/%m/%d') AS prev_key
FROM rating_csv
