-- Ten consecutive runs of plays.
SELECT play_id, (ntile(10) OVER (ORDER BY play_id) - 1)::INTEGER AS fold
FROM (SELECT DISTINCT play_id FROM tracking)
