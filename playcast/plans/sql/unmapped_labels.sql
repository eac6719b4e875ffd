-- The raw values that cleaning does not understand.
-- uses: clean_rows
SELECT column_name, raw_value, count(*) AS n_rows, count(DISTINCT play_id) AS plays
FROM (
    SELECT
        play_id,
        if(stadium_type_clean = -1, stadium_type, NULL) AS stadium_type,
        if(weather_score = 0, game_weather, NULL) AS game_weather,
        if(surface IS NULL, turf, NULL) AS turf,
        if(wind_speed_clean = -1, wind_speed, NULL) AS wind_speed,
        if(wind_direction_clean = -1, wind_direction, NULL) AS wind_direction,
        if(clock_seconds IS NULL, game_clock, NULL) AS game_clock,
        if(height_inches IS NULL, player_height, NULL) AS player_height,
        if(home_team IS NULL, raw_home_team, NULL) AS home_team,
        if(visitor_team IS NULL, raw_visitor_team, NULL) AS visitor_team
    FROM clean_rows
    WHERE batch_id IS NULL
) UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (play_id))))
GROUP BY column_name, raw_value
