-- Position means and side means of each two-sided play.
-- uses: sided_rows, pivot_names, pivot_means
SELECT play_id, [of_all[name] FOR name IN names] AS position_pivot, COLUMNS('_mean_')
FROM (
    SELECT
        play_id,
        (SELECT names FROM pivot_names) AS names,
        avg(speed) FILTER (side = 'offense') AS offense_mean_speed,
        avg(accel) FILTER (side = 'offense') AS offense_mean_accel,
        avg(speed) FILTER (side = 'defense') AS defense_mean_speed,
        avg(accel) FILTER (side = 'defense') AS defense_mean_accel
    FROM sided_rows
    WHERE batch_id IS NULL
    GROUP BY play_id
    HAVING count(DISTINCT side) = 2
)
LEFT JOIN (SELECT * FROM pivot_means WHERE batch_id IS NULL) USING (play_id)
