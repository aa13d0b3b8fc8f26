-- The bulk rating rows of the latest ingest day.
SELECT seq, ingest_date, load_id, user_id, movie_id, rating, rated_at
FROM rating_csv WHERE ingest_date = (SELECT max(ingest_date) FROM rating_csv)
