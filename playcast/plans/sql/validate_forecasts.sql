-- Each model's forecasts by their first defect.
SELECT
    model_name,
    count(*) AS n_rows,
    count(DISTINCT play_id) AS forecasts,
    count(DISTINCT play_id) FILTER (class = 'wrong_length') AS wrong_length,
    count(DISTINCT play_id) FILTER (class = 'not_finite') AS not_finite,
    count(DISTINCT play_id) FILTER (class = 'has_negative') AS has_negative,
    count(DISTINCT play_id) FILTER (class = 'wrong_mass') AS wrong_mass,
    count(DISTINCT play_id) FILTER (class = 'proper') AS proper
FROM (
    SELECT *, CASE
        WHEN len(pmf) IS DISTINCT FROM 199 THEN 'wrong_length'
        WHEN len([entry FOR entry IN pmf IF isfinite(entry)]) < 199 THEN 'not_finite'
        WHEN list_min(pmf) < 0 THEN 'has_negative'
        WHEN abs(list_sum(pmf) - 1) > 1e-6 THEN 'wrong_mass'
        ELSE 'proper'
    END AS class
    FROM model_forecasts
)
GROUP BY model_name
