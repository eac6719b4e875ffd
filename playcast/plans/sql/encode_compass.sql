-- Each history row's wind direction as letters and as a bearing.
-- uses: clean_rows
SELECT play_id, player_id, wind_direction, compass, wind_direction_clean
FROM clean_rows
WHERE batch_id IS NULL
