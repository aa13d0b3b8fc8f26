-- Each distinct bulk-rating user id with its profile's history size and recommendation flag when found.
SELECT r.user_id, p.user_id IS NOT NULL AS found,
       CASE WHEN p.user_id IS NOT NULL THEN CAST(coalesce(len(p.history), 0) AS INTEGER) END AS history_size,
       CASE WHEN p.user_id IS NOT NULL THEN p.recommendations IS NOT NULL END AS has_recommendations
FROM (SELECT DISTINCT user_id FROM rating_csv WHERE user_id IS NOT NULL) r
LEFT JOIN profile_state p ON p.user_id = r.user_id
