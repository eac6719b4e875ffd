-- The history with the newest delivery of each labelled feed play merged in.
-- uses: truths
WITH labelled AS (
    SELECT tracking_feed.* EXCLUDE (batch_id, sent_at, received_at), yards, 'feed' AS origin
    FROM tracking_feed
    JOIN truths USING (play_id)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY play_id)
)
SELECT *, 'history' AS origin FROM tracking ANTI JOIN labelled USING (play_id)
UNION ALL
SELECT * FROM labelled
