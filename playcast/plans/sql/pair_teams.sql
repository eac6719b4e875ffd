-- Each play's offense and defense team columns in one row.
-- uses: team_context
SELECT *
FROM (SELECT play_id, COLUMNS(* EXCLUDE (play_id, side)) AS "offense_\0" FROM team_context WHERE side = 'offense')
JOIN (SELECT play_id, COLUMNS(* EXCLUDE (play_id, side)) AS "defense_\0" FROM team_context WHERE side = 'defense')
    USING (play_id)
