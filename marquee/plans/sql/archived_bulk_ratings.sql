-- The bulk rating rows with their yyyy-MM month.
SELECT seq, strftime(ingest_date, '%Y-%m') AS month, ingest_date, user_id, movie_id, rating, rated_at FROM rating_csv
