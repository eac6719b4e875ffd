-- The clean rows of plays and deliveries with exactly one rusher row, each with its side.
-- uses: clean_rows
SELECT *, if(team = rusher_team, 1, 0) AS is_on_offense, if(team = rusher_team, 'offense', 'defense') AS side
FROM (
    SELECT *, max(team) FILTER (is_rusher = 1) OVER (PARTITION BY batch_id, play_id) AS rusher_team
    FROM clean_rows
    QUALIFY sum(is_rusher) OVER (PARTITION BY batch_id, play_id) = 1
)
