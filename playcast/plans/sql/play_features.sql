-- The wide rows of the history.
-- uses: play_rows
SELECT * EXCLUDE (batch_id) FROM play_rows WHERE batch_id IS NULL
