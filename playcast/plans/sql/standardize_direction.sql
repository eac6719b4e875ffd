-- Each history row's place and heading with the offense running right.
-- uses: clean_rows
SELECT play_id, player_id, yard_line_std, x_std, y_std, x_rel, dir_rad, dir_std
FROM clean_rows
WHERE batch_id IS NULL
