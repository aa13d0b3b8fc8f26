-- Each profile's history as movie:rating tokens.
SELECT user_id,
       coalesce(list_transform(history, lambda x: coalesce(x.movie_id, 'null') || ':' || coalesce(CAST(x.rating AS VARCHAR), 'null')),
                []) AS tokens
FROM profile_state
