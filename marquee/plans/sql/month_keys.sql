-- Each landing day's yyyy-MM month.
SELECT DISTINCT ingest_date, strftime(ingest_date, '%Y-%m') AS month_key FROM rating_csv
