-- Each play's only ball carrier.
-- uses: sided_rows
SELECT
    play_id,
    x_rel AS rusher_x_rel,
    y_std AS rusher_y_std,
    speed AS rusher_speed,
    accel AS rusher_accel,
    player_position AS rusher_position
FROM sided_rows
WHERE batch_id IS NULL AND is_rusher = 1
