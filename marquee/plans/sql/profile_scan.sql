-- Every stored profile.
SELECT user_id, history, recommendations FROM profile_state
