-- Share of catalog movies in anyone's latest top 20, per month.
WITH latest AS (
    SELECT month, user_id, movie_ids[1:20] AS top FROM rec_lists
    QUALIFY row_number() OVER (PARTITION BY month, user_id ORDER BY list_id DESC) = 1
), named AS (
    SELECT month, unnest(top) AS movie_id FROM latest
), covered AS (
    SELECT month, count(DISTINCT movie_id) AS n FROM named WHERE movie_id IN (SELECT movie_id FROM catalog_state) GROUP BY month
), movies AS (
    SELECT count(*) AS n FROM catalog_state
)
SELECT l.month, count(*) AS users, coalesce(any_value(c.n), 0) AS covered, any_value(m.n) AS movies,
       coalesce(any_value(c.n), 0) / any_value(m.n) AS coverage
FROM latest l LEFT JOIN covered c USING (month), movies m GROUP BY l.month
