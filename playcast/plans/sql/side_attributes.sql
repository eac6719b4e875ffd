-- The score and code of each history row's own team.
-- uses: clean_rows
SELECT play_id, player_id, team, score, team_code
FROM clean_rows
WHERE batch_id IS NULL
