-- The mean of each play's usable forecasts.
-- uses: forecast_bins
SELECT play_id, n_models, list(chance ORDER BY n) AS pmf
FROM (SELECT play_id, n, count(*)::INTEGER AS n_models, avg(chance) AS chance FROM forecast_bins GROUP BY play_id, n)
GROUP BY play_id, n_models
