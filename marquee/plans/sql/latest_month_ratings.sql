-- The bulk rating rows of the latest ingest month.
SELECT seq, ingest_date, user_id, movie_id, rating, rated_at
FROM rating_csv
WHERE strftime(ingest_date, '%Y-%m') = (SELECT strftime(max(ingest_date), '%Y-%m') FROM rating_csv)
