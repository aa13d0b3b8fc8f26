-- The bulk rating rows as landed.
SELECT seq, ingest_date, load_id, user_id, movie_id, rating, rated_at FROM rating_csv
