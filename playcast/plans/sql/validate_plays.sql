-- The faults of each play of the history.
-- uses: finite_rows
SELECT
    play_id,
    count(*) AS n_rows,
    count(DISTINCT player_id) AS n_players,
    count(*) - count(DISTINCT finite_rows) AS repeated_rows,
    count(*) FILTER (player_id = rusher_id) AS rusher_rows,
    count(*) FILTER (team = 'home') AS home_rows,
    count(*) FILTER (team = 'away') AS away_rows,
    (count(DISTINCT [rusher_id]) > 1)::INTEGER
        + (count(DISTINCT [season]) > 1)::INTEGER
        + (count(DISTINCT [game_week]) > 1)::INTEGER
        + (count(DISTINCT [game_quarter]) > 1)::INTEGER
        + (count(DISTINCT [down]) > 1)::INTEGER
        + (count(DISTINCT [distance]) > 1)::INTEGER
        + (count(DISTINCT [game_clock]) > 1)::INTEGER
        + (count(DISTINCT [home_team]) > 1)::INTEGER
        + (count(DISTINCT [visitor_team]) > 1)::INTEGER
        + (count(DISTINCT [possession_team]) > 1)::INTEGER
        + (count(DISTINCT [field_position]) > 1)::INTEGER
        + (count(DISTINCT [yard_line]) > 1)::INTEGER
        + (count(DISTINCT [play_direction]) > 1)::INTEGER
        + (count(DISTINCT [home_score]) > 1)::INTEGER
        + (count(DISTINCT [visitor_score]) > 1)::INTEGER
        + (count(DISTINCT [offense_formation]) > 1)::INTEGER
        + (count(DISTINCT [offense_personnel]) > 1)::INTEGER
        + (count(DISTINCT [defense_personnel]) > 1)::INTEGER
        + (count(DISTINCT [defenders_in_box]) > 1)::INTEGER
        + (count(DISTINCT [stadium_type]) > 1)::INTEGER
        + (count(DISTINCT [turf]) > 1)::INTEGER
        + (count(DISTINCT [game_weather]) > 1)::INTEGER
        + (count(DISTINCT [wind_speed]) > 1)::INTEGER
        + (count(DISTINCT [wind_direction]) > 1)::INTEGER
        + (count(DISTINCT [temperature]) > 1)::INTEGER
        + (count(DISTINCT [humidity]) > 1)::INTEGER
        + (count(DISTINCT [yards]) > 1)::INTEGER AS uneven_columns,
    [n_rows, n_players, home_rows, away_rows, rusher_rows, uneven_columns] = [22, 22, 11, 11, 1, 0] AS well_formed
FROM finite_rows
WHERE batch_id IS NULL
GROUP BY play_id
