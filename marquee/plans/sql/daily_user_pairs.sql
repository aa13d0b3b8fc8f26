-- Per ingest day and user, the day's valid bulk (movie, rating) pairs by ascending seq.
SELECT ingest_date, user_id,
       list({'movie_id': movie_id, 'rating': TRY_CAST(trim(rating) AS DOUBLE)} ORDER BY seq) AS pairs
FROM rating_csv
WHERE coalesce(user_id, '') <> '' AND coalesce(movie_id, '') <> '' AND coalesce(rated_at, '') <> ''
  AND regexp_full_match(rating, '\s*[+-]?([0-9]{1,300}(\.[0-9]*)?|\.[0-9]+)\s*')
GROUP BY ingest_date, user_id
