-- Feature values in training units.
-- uses: feature_values, feature_moments
SELECT batch_id, play_id, yards, feature_index, feature, (value - mean) / divisor AS value
FROM feature_values
JOIN feature_moments USING (feature)
