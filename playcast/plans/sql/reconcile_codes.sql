-- Each history row's team codes in one spelling.
-- uses: clean_rows
SELECT play_id, player_id, possession_team, home_team, visitor_team, field_position
FROM clean_rows
WHERE batch_id IS NULL
