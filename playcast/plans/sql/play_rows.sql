-- One wide row per usable play of the history and delivery of the feed.
-- uses: sided_rows, pivot_names, pivot_means
SELECT plays.* REPLACE (
    [of_possible[name] FOR name IN plays.position_pivot] AS position_pivot,
    [list_min([flags[place] FOR flags IN offense_formation]) FOR place IN range(1, 9)] AS offense_formation,
    [list_min([flags[place] FOR flags IN defense_formation]) FOR place IN range(1, 9)] AS defense_formation
)
FROM (
    SELECT
        batch_id,
        play_id,
        min(yards) AS yards,
        min(season) AS season,
        min(game_week) AS game_week,
        min(game_quarter) AS game_quarter,
        min(down) AS down,
        min(distance) AS distance,
        min(temperature) AS temperature,
        min(humidity) AS humidity,
        min(stadium_type_clean) AS stadium_type_clean,
        min(weather_score) AS weather_score,
        min(turf_natural) AS turf_natural,
        min(wind_speed_clean) AS wind_speed_clean,
        min(wind_direction_clean) AS wind_direction_clean,
        min(yards_left) AS yards_left,
        min(clock_seconds) AS clock_seconds,
        min(yard_line_std) AS yard_line_std,
        (SELECT names FROM pivot_names) AS position_pivot,
        avg(speed) FILTER (side = 'offense') AS offense_mean_speed,
        avg(accel) FILTER (side = 'offense') AS offense_mean_accel,
        avg(speed) FILTER (side = 'defense') AS defense_mean_speed,
        avg(accel) FILTER (side = 'defense') AS defense_mean_accel,
        min(score) FILTER (side = 'offense') AS offense_score,
        min(team_code) FILTER (side = 'offense') AS offense_team_code,
        min(offense_personnel) FILTER (side = 'offense') AS offense_offense_personnel,
        min(defense_personnel) FILTER (side = 'offense') AS offense_defense_personnel,
        min(defenders_in_box) FILTER (side = 'offense') AS offense_defenders_in_box,
        list(formation) FILTER (side = 'offense') AS offense_formation,
        min(score) FILTER (side = 'defense') AS defense_score,
        min(team_code) FILTER (side = 'defense') AS defense_team_code,
        min(offense_personnel) FILTER (side = 'defense') AS defense_offense_personnel,
        min(defense_personnel) FILTER (side = 'defense') AS defense_defense_personnel,
        min(defenders_in_box) FILTER (side = 'defense') AS defense_defenders_in_box,
        list(formation) FILTER (side = 'defense') AS defense_formation,
        min(x_rel) FILTER (is_rusher = 1) AS rusher_x_rel,
        min(y_std) FILTER (is_rusher = 1) AS rusher_y_std,
        min(speed) FILTER (is_rusher = 1) AS rusher_speed,
        min(accel) FILTER (is_rusher = 1) AS rusher_accel,
        min(player_position) FILTER (is_rusher = 1) AS rusher_position
    FROM sided_rows
    WHERE is_possible
    GROUP BY batch_id, play_id
    HAVING count(DISTINCT side) = 2 AND max(is_rusher) = 1
) plays
LEFT JOIN pivot_means means ON plays.play_id = means.play_id AND plays.batch_id IS NOT DISTINCT FROM means.batch_id
