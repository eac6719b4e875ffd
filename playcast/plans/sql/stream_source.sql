-- The size of each feed delivery.
SELECT
    batch_id,
    play_id,
    count(*) AS n_rows,
    count(DISTINCT player_id) AS n_players,
    count(*) FILTER (player_id = rusher_id) AS rusher_rows,
    max(received_at) AS received_at
FROM tracking_feed
GROUP BY batch_id, play_id
