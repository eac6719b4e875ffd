-- The layout of clean player rows, for the history and the feed.
-- uses: sided_rows
SELECT
    batch_id, play_id, player_id, team, player_position,
    struct_pack(x, y, heading, player_weight) AS raw_player,
    speed, accel,
    struct_pack(rusher_id, game_clock, field_position, yard_line, play_direction) AS raw_play,
    struct_pack(season, game_week, game_quarter, down, distance, home_score, visitor_score) AS situation,
    home_team, visitor_team, possession_team,
    struct_pack(offense_personnel, defense_personnel, defenders_in_box) AS personnel,
    struct_pack(stadium_type, turf, game_weather, wind_speed, wind_direction) AS raw_conditions,
    temperature, humidity, yards, stadium_type_clean, weather_score, turf_natural, wind_speed_clean,
    wind_direction_clean, clock_seconds, height_inches, bmi, home_possession, home_field, is_rusher, to_right, to_left,
    rusher_team, is_on_offense, yards_left, yard_line_std, x_std, y_std, dir_rad, dir_std, formation
FROM sided_rows
WHERE is_possible
