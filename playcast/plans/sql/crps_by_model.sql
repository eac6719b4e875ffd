-- Each model's mean score.
-- uses: crps_by_play
SELECT model_name, count(*) AS plays, avg(crps) AS crps FROM crps_by_play GROUP BY model_name
