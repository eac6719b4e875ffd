-- The score of the mean of the best n models, for each n.
-- uses: crps_by_model, forecast_bins, truths
WITH ranked AS (
    SELECT model_name, (row_number() OVER (ORDER BY crps, model_name))::INTEGER AS place FROM crps_by_model
), blends AS (
    SELECT added.place AS n_models, added.model_name AS added_model, play_id, n, avg(running) AS running
    FROM forecast_bins
    JOIN ranked member USING (model_name)
    JOIN ranked added ON member.place <= added.place
    GROUP BY ALL
)
SELECT
    n_models,
    added_model,
    count(DISTINCT play_id) AS plays,
    avg(pow(least(greatest(running, 0), 1) - (yards <= n)::INTEGER, 2)) AS crps
FROM blends
JOIN truths USING (play_id)
GROUP BY n_models, added_model
