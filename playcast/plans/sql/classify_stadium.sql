-- Each history row's stadium label and class.
-- uses: clean_rows
SELECT play_id, player_id, stadium_type, stadium_label, stadium_type_clean
FROM clean_rows
WHERE batch_id IS NULL
