-- The cumulative form of each usable forecast.
-- uses: forecast_bins
SELECT play_id, model_name, list(cdf ORDER BY n) AS cdf FROM forecast_bins GROUP BY play_id, model_name
