-- Stated cumulative chances against how often they came true.
-- uses: forecast_bins, truths
SELECT
    model_name,
    least(floor(10 * cdf), 9)::INTEGER AS band,
    count(*) AS claims,
    avg(cdf) AS mean_chance,
    avg((yards <= n)::INTEGER) AS hit_rate
FROM forecast_bins
JOIN truths USING (play_id)
GROUP BY model_name, band
