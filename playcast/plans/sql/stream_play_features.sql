-- The wide row of each play's newest usable delivery.
-- uses: feed_play_features
SELECT play_id, * EXCLUDE (play_id)
FROM feed_play_features
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY play_id)
