-- Each model's mean score per down and formation.
-- uses: crps_by_play, newest_situations
SELECT model_name, down, offense_formation, count(*) AS plays, avg(crps) AS crps
FROM crps_by_play
LEFT JOIN newest_situations USING (play_id)
GROUP BY model_name, down, offense_formation
