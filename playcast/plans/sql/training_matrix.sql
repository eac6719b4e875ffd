-- Each training play's fold, scaled vector and target.
-- uses: scaled_values
SELECT
    play_id,
    yards,
    (ntile(10) OVER (ORDER BY play_id) - 1)::INTEGER AS fold,
    list(value ORDER BY feature) AS features,
    [(n = yards)::DOUBLE FOR n IN range(-99, 100)] AS target
FROM scaled_values
WHERE batch_id IS NULL
GROUP BY play_id, yards
