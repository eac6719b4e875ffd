-- The score of each usable forecast of a play with a truth.
-- uses: forecast_bins, truths
SELECT play_id, model_name, yards, avg(pow(cdf - (yards <= n)::INTEGER, 2)) AS crps
FROM forecast_bins
JOIN truths USING (play_id)
GROUP BY play_id, model_name, yards
