-- Mean measurements per play, side and position.
-- uses: sided_rows
SELECT
    play_id, side, player_position, count(*) AS n_rows,
    avg(bmi) AS bmi, avg(x_rel) AS x_rel, avg(y_std) AS y_std, avg(speed) AS speed, avg(accel) AS accel
FROM sided_rows
WHERE batch_id IS NULL AND player_position IS NOT NULL
GROUP BY play_id, side, player_position
