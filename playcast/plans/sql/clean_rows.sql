-- Every history and feed row with all values that can be derived from the row alone.
-- uses: finite_rows, team_codes, stadium_labels, weather_scores, wind_speeds, wind_directions
SELECT
    *,
    60 * clock[1] + clock[2] + clock[3] / 60 AS clock_seconds,
    12 * height[1] + height[2] AS height_inches,
    703 * player_weight::DOUBLE / pow(nullif(height_inches, 0), 2) AS bmi,
    if(surface = 'Natural', 1, 0) AS turf_natural,
    if(possession_team = home_team, 1, 0) AS home_possession,
    if(field_position = home_team, 1, 0) AS home_field,
    if(player_id = rusher_id, 1, 0) AS is_rusher,
    if(direction = 'right', 1, 0) AS to_right,
    if(direction = 'left', 1, 0) AS to_left,
    if(home_field = 1, 100 - yard_line, yard_line) AS to_right_goal,
    if(to_right = 1, to_right_goal, 100 - to_right_goal) AS yards_left,
    (yards > yards_left OR yards < yards_left - 100) IS NOT TRUE AS is_possible,
    if(coalesce(field_position, '') = possession_team, yard_line, 100 - yard_line) AS yard_line_std,
    if(to_left = 1, 120 - x, x) AS x_std,
    if(to_left = 1, 160 / 3 - y, y) AS y_std,
    x_std - yard_line_std AS x_rel,
    radians(fmod(90 - heading, 360)) AS dir_rad,
    if(to_left = 1, fmod(dir_rad + pi(), 2 * pi()), dir_rad) AS dir_std,
    [
        if(offense_formation = name, 1, 0)
        FOR name IN ['ACE', 'EMPTY', 'I_FORM', 'JUMBO', 'PISTOL', 'SHOTGUN', 'SINGLEBACK', 'WILDCAT']
    ] AS formation,
    CASE team WHEN 'home' THEN home_score WHEN 'away' THEN visitor_score ELSE 0 END AS score,
    CASE team WHEN 'home' THEN home_team WHEN 'away' THEN visitor_team ELSE '' END AS team_code
FROM (
    SELECT
        r.* REPLACE (possession.code AS possession_team, home.code AS home_team, visitor.code AS visitor_team),
        r.home_team AS raw_home_team,
        r.visitor_team AS raw_visitor_team,
        stadium_label, stadium_type_clean, weather_score, wind_speed_clean, compass, wind_direction_clean, surface,
        regexp_replace(play_direction, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS direction,
        [
            try_cast(regexp_extract(piece, '^[\pZ\t-\r\x{85}]*([0-9]{1,6})[\pZ\t-\r\x{85}]*$', 1) AS INTEGER)
            FOR piece IN string_split(game_clock, ':')
        ] AS clock,
        [
            try_cast(regexp_extract(piece, '^[\pZ\t-\r\x{85}]*([0-9]{1,6})[\pZ\t-\r\x{85}]*$', 1) AS INTEGER)
            FOR piece IN string_split(player_height, '-')
        ] AS height
    FROM finite_rows r
    JOIN stadium_labels s ON r.stadium_type IS NOT DISTINCT FROM s.stadium_type
    JOIN weather_scores w ON r.game_weather IS NOT DISTINCT FROM w.game_weather
    JOIN wind_speeds v ON r.wind_speed IS NOT DISTINCT FROM v.wind_speed
    JOIN wind_directions d ON r.wind_direction IS NOT DISTINCT FROM d.wind_direction
    LEFT JOIN turf_types t ON r.turf = t.turf
    LEFT JOIN team_codes possession ON r.possession_team = possession.spelling
    LEFT JOIN team_codes home ON r.home_team = home.spelling
    LEFT JOIN team_codes visitor ON r.visitor_team = visitor.spelling
)
