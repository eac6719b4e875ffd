-- Per snapshot, its position means by name: over all rows, and over those with a possible outcome.
-- uses: sided_rows
SELECT
    batch_id,
    play_id,
    map_from_entries(list((name, of_all))) AS of_all,
    map_from_entries(list((name, of_possible))) AS of_possible
FROM (
    SELECT
        batch_id,
        play_id,
        side || '_' || metric || '_' || lower(player_position) AS name,
        avg(value) AS of_all,
        avg(value) FILTER (is_possible) AS of_possible
    FROM sided_rows UNPIVOT (value FOR metric IN (bmi, x_rel, y_std, speed, accel))
    WHERE regexp_full_match(player_position, '[A-Z]+')
    GROUP BY ALL
)
GROUP BY ALL
