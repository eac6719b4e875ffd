-- The history rows whose outcome fits on the field.
-- uses: clean_rows
SELECT play_id, player_id, yard_line, yards_left, yards
FROM clean_rows
WHERE batch_id IS NULL AND is_possible
