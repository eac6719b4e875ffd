-- The clean player rows of the feed.
-- uses: player_rows
SELECT * EXCLUDE (yards) FROM player_rows WHERE batch_id IS NOT NULL
