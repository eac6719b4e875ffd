-- The history's players by side.
-- uses: sided_rows
SELECT side, play_id, player_id, team, player_position, x, y, speed, accel
FROM sided_rows
WHERE batch_id IS NULL
