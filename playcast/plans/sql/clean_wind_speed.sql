-- Each history row's wind speed as a number.
-- uses: clean_rows
SELECT play_id, player_id, wind_speed, wind_speed_clean
FROM clean_rows
WHERE batch_id IS NULL
