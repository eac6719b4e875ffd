-- Each usable delivery's scaled vector.
-- uses: scaled_values
SELECT batch_id, play_id, list(value ORDER BY feature) AS features
FROM scaled_values
WHERE batch_id IS NOT NULL
GROUP BY batch_id, play_id
