-- The clean player rows of the history.
-- uses: player_rows
SELECT * EXCLUDE (batch_id) FROM player_rows WHERE batch_id IS NULL
