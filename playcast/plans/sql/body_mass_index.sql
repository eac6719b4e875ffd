-- Each history row's height in inches and body mass index.
-- uses: clean_rows
SELECT play_id, player_id, player_height, player_weight, height_inches, bmi
FROM clean_rows
WHERE batch_id IS NULL
