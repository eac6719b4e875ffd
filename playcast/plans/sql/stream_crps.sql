-- Each model's mean score per day on which the current results arrived.
-- uses: crps_by_play, truths
SELECT model_name, received_at::DATE AS result_date, count(*) AS plays, avg(crps) AS crps
FROM crps_by_play
JOIN truths USING (play_id)
GROUP BY model_name, result_date
