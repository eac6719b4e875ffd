-- Each ball carrier's totals.
-- uses: sided_rows
WITH carries AS (
    SELECT play_id, player_id AS rusher_id, if(yards BETWEEN -99 AND 99, yards, NULL) AS yards, speed
    FROM sided_rows
    WHERE batch_id IS NULL AND is_rusher = 1
), faced AS (
    SELECT carries.rusher_id, avg(sided_rows.speed) AS mean_defense_speed
    FROM carries
    JOIN sided_rows USING (play_id)
    WHERE batch_id IS NULL AND side = 'defense'
    GROUP BY ALL
)
SELECT
    rusher_id,
    count(*) AS carries,
    count(yards) AS measured,
    sum(yards)::BIGINT AS total_yards,
    avg(yards) AS mean_yards,
    median(yards::DOUBLE) AS median_yards,
    avg(speed) AS mean_speed,
    mean_defense_speed
FROM carries
LEFT JOIN faced USING (rusher_id)
GROUP BY rusher_id, mean_defense_speed
