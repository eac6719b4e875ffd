-- The typed rows of the accepted export lines.
-- uses: export_lines
SELECT
    fields[1]::BIGINT AS play_id,
    fields[2]::BIGINT AS player_id,
    fields[3] AS team,
    fields[4] AS player_position,
    fields[5]::DOUBLE AS x,
    fields[6]::DOUBLE AS y,
    fields[7]::DOUBLE AS speed,
    fields[8]::DOUBLE AS accel,
    fields[9]::DOUBLE AS heading,
    fields[10] AS player_height,
    fields[11]::INTEGER AS player_weight,
    fields[12]::BIGINT AS rusher_id,
    fields[13]::INTEGER AS season,
    fields[14]::INTEGER AS game_week,
    fields[15]::INTEGER AS game_quarter,
    fields[16]::INTEGER AS down,
    fields[17]::INTEGER AS distance,
    fields[18] AS game_clock,
    fields[19] AS home_team,
    fields[20] AS visitor_team,
    fields[21] AS possession_team,
    fields[22] AS field_position,
    fields[23]::INTEGER AS yard_line,
    fields[24] AS play_direction,
    fields[25]::INTEGER AS home_score,
    fields[26]::INTEGER AS visitor_score,
    fields[27] AS offense_formation,
    fields[28] AS offense_personnel,
    fields[29] AS defense_personnel,
    fields[30]::INTEGER AS defenders_in_box,
    fields[31] AS stadium_type,
    fields[32] AS turf,
    fields[33] AS game_weather,
    fields[34] AS wind_speed,
    fields[35] AS wind_direction,
    fields[36]::DOUBLE AS temperature,
    fields[37]::DOUBLE AS humidity,
    fields[38]::INTEGER AS yards
FROM export_lines
WHERE status = 'accepted'
