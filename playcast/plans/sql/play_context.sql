-- The versions of each play's cleaned situation.
-- uses: clean_rows
SELECT DISTINCT
    play_id, season, game_week, game_quarter, down, distance, temperature, humidity, stadium_type_clean,
    weather_score, turf_natural, wind_speed_clean, wind_direction_clean, yards_left, clock_seconds, yard_line_std,
    yards
FROM clean_rows
WHERE batch_id IS NULL
