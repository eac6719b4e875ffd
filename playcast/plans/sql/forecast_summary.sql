-- Quantiles and practical chances of each usable forecast.
-- uses: forecast_bins, newest_situations
SELECT
    play_id,
    model_name,
    min(n) FILTER (cdf >= 0.1) AS p10,
    min(n) FILTER (cdf >= 0.5) AS p50,
    min(n) FILTER (cdf >= 0.9) AS p90,
    min(cdf) FILTER (n = -1) AS loss_chance,
    distance,
    if(distance IS NULL, NULL, 1 - coalesce(arg_max(cdf, n) FILTER (n < distance), 0)) AS first_down_chance
FROM forecast_bins
LEFT JOIN newest_situations USING (play_id)
GROUP BY play_id, model_name, distance
