-- The feed deliveries that give no play row, and why.
-- uses: feed_play_features
SELECT batch_id, play_id, count(*) AS n_rows, CASE
    WHEN count(*) FILTER (player_id = rusher_id) = 0 THEN 'no_rusher'
    WHEN count(*) FILTER (player_id = rusher_id) > 1 THEN 'several_rushers'
    WHEN count(team) FILTER (player_id = rusher_id) = 0 THEN 'no_offense'
    ELSE 'no_defense'
END AS reason
FROM tracking_feed
ANTI JOIN feed_play_features USING (batch_id, play_id)
GROUP BY batch_id, play_id
