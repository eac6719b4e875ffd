-- Mean motion per play and side.
-- uses: sided_rows
SELECT play_id, side, count(*) AS n_rows, avg(speed) AS mean_speed, avg(accel) AS mean_accel
FROM sided_rows
WHERE batch_id IS NULL
GROUP BY play_id, side
