-- Each feature's place, mean and spread over the training plays.
-- uses: feature_values
SELECT
    (row_number() OVER (ORDER BY feature) - 1)::INTEGER AS feature_index,
    feature,
    avg(value) AS mean,
    if(max(value) - min(value) < 1e-9, 0, stddev_pop(value)) AS std,
    if(std = 0, 1, std) AS divisor
FROM feature_values
WHERE batch_id IS NULL
GROUP BY feature
