-- Each history row's role and direction flags.
-- uses: clean_rows
SELECT play_id, player_id, home_possession, home_field, is_rusher, to_right, to_left
FROM clean_rows
WHERE batch_id IS NULL
