-- The cells of the published file of mean forecasts.
-- uses: forecast_bins
SELECT play_id, 'Yards' || n AS column_name, least(greatest(avg(running), 0), 1) AS probability
FROM forecast_bins
GROUP BY play_id, n
