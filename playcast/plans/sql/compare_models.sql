-- Every two models on the plays that both forecast.
-- uses: crps_by_play
SELECT
    a.model_name AS model_a,
    b.model_name AS model_b,
    count(*) AS plays,
    avg(a.crps) AS crps_a,
    avg(b.crps) AS crps_b,
    avg(a.crps - b.crps) AS mean_difference,
    stddev_samp(a.crps - b.crps) / sqrt(count(*)) AS std_error
FROM crps_by_play a
JOIN crps_by_play b ON a.play_id = b.play_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
