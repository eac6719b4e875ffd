-- The five best models.
-- uses: crps_by_model
SELECT (row_number() OVER (ORDER BY crps, model_name))::INTEGER AS model_rank, *
FROM crps_by_model
QUALIFY model_rank <= 5
