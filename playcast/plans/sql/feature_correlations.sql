-- The correlation of every two of the features and the label over the training plays.
-- uses: feature_values
WITH variables AS (
    SELECT play_id, feature, value FROM feature_values WHERE batch_id IS NULL
    UNION
    SELECT play_id, 'yards', yards FROM feature_values WHERE batch_id IS NULL
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    if(least(max(a.value) - min(a.value), max(b.value) - min(b.value)) < 1e-9, NULL, corr(a.value, b.value))
        AS correlation
FROM variables a
JOIN variables b ON a.play_id = b.play_id AND a.feature < b.feature
GROUP BY feature_a, feature_b
