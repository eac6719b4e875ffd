-- The feed's volume, delay and gaps per hour of sending.
-- uses: finite_rows
SELECT
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS n_rows,
    count(*) FILTER (delay > 60) AS late_rows,
    max(delay) AS max_delay_seconds,
    count(*) FILTER (x IS NULL OR y IS NULL OR speed IS NULL OR accel IS NULL OR heading IS NULL) AS incomplete_rows
FROM (SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM finite_rows WHERE batch_id IS NOT NULL)
GROUP BY hour_start
