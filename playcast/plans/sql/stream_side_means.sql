-- Each delivery's rusher and side speeds.
-- uses: sided_rows
SELECT
    batch_id,
    play_id,
    count(*) FILTER (side = 'offense') AS offense_rows,
    count(*) FILTER (side = 'defense') AS defense_rows,
    min(speed) FILTER (is_rusher = 1) AS rusher_speed,
    avg(speed) FILTER (side = 'offense') AS offense_mean_speed,
    avg(accel) FILTER (side = 'offense') AS offense_mean_accel,
    avg(speed) FILTER (side = 'defense') AS defense_mean_speed,
    avg(accel) FILTER (side = 'defense') AS defense_mean_accel
FROM sided_rows
WHERE batch_id IS NOT NULL
GROUP BY batch_id, play_id
