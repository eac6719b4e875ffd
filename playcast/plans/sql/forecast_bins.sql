-- One row per usable forecast and yard bin n, with its chance, running sum and clipped cdf.
SELECT
    *,
    sum(chance) OVER (PARTITION BY play_id, model_name ORDER BY n) AS running,
    least(greatest(running, 0), 1) AS cdf
FROM (
    SELECT DISTINCT play_id, model_name, unnest(range(-99, 100))::INTEGER AS n, unnest(pmf) AS chance
    FROM model_forecasts
    WHERE len(pmf) = 199 AND len([entry FOR entry IN pmf IF isfinite(entry)]) = 199
)
