-- Each training play's unscaled vector.
-- uses: feature_values
SELECT play_id, yards, list(value ORDER BY feature) AS features
FROM feature_values
WHERE batch_id IS NULL
GROUP BY play_id, yards
