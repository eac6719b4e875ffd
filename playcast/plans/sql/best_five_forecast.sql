-- The cumulative form of the mean of the five best models' forecasts.
-- uses: forecast_bins, top_models
SELECT play_id, n_models, list(least(greatest(running, 0), 1) ORDER BY n) AS cdf
FROM (
    SELECT play_id, n, count(*)::INTEGER AS n_models, avg(running) AS running
    FROM forecast_bins
    SEMI JOIN top_models USING (model_name)
    GROUP BY play_id, n
)
GROUP BY play_id, n_models
