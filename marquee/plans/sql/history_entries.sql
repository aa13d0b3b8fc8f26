-- One row per stored history entry with its 0-based position and integer ids.
SELECT user_id, CAST(pos - 1 AS INTEGER) AS pos, h.movie_id AS movie_id, h.rating AS rating,
       CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS INTEGER) END AS "user",
       CASE WHEN regexp_full_match(h.movie_id, '[+-]?[0-9]+') THEN TRY_CAST(h.movie_id AS INTEGER) END AS item
FROM (SELECT user_id, unnest(history) AS h, unnest(range(1, len(history) + 1)) AS pos
      FROM profile_state WHERE len(history) > 0)
