-- Each feed play's situation in its newest delivery.
SELECT play_id, min(down) AS down, min(distance) AS distance, min(offense_formation) AS offense_formation
FROM (SELECT * FROM tracking_feed QUALIFY batch_id = max(batch_id) OVER (PARTITION BY play_id))
GROUP BY play_id
