-- The catalog's key columns and nested genres.
SELECT movie_id, title, rating_count, rating_sum, rating_avg, genres FROM catalog_state
