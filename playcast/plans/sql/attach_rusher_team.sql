-- Each history row's ball-carrying team and offense flag.
-- uses: sided_rows
SELECT play_id, player_id, team, rusher_team, is_on_offense
FROM sided_rows
WHERE batch_id IS NULL
