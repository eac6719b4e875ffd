-- Each history row's playing surface.
-- uses: clean_rows
SELECT play_id, player_id, turf, surface, turf_natural
FROM clean_rows
WHERE batch_id IS NULL
