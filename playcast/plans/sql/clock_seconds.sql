-- Each history row's game clock in seconds.
-- uses: clean_rows
SELECT play_id, player_id, game_clock, clock_seconds
FROM clean_rows
WHERE batch_id IS NULL
