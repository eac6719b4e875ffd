-- Each feed row's formation and position as indicators of the history's values.
SELECT
    batch_id, play_id, player_id, offense_formation, player_position,
    [if(name = offense_formation, 1, 0) FOR name IN coalesce(formations, []) IF name IS NOT NULL] AS formation_vector,
    [if(name = player_position, 1, 0) FOR name IN coalesce(positions, []) IF name IS NOT NULL] AS position_vector
FROM (
    SELECT
        *,
        (SELECT list_sort(list(DISTINCT offense_formation)) FROM tracking) AS formations,
        (SELECT list_sort(list(DISTINCT player_position)) FROM tracking) AS positions
    FROM tracking_feed
)
