-- Each feature's mean and spread over the feed, in training units.
-- uses: scaled_values
SELECT feature_index, feature, avg(value) AS mean_shift, stddev_pop(value) AS spread_ratio
FROM scaled_values
WHERE batch_id IS NOT NULL
GROUP BY feature_index, feature
