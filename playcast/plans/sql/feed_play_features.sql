-- The wide rows of the feed.
-- uses: play_rows
SELECT * EXCLUDE (yards) FROM play_rows WHERE batch_id IS NOT NULL
