-- The category values that only the feed has.
SELECT
    column_name, raw_value, count(*) AS n_rows, count(DISTINCT play_id) AS plays, min(received_at) AS first_received_at
FROM (SELECT * FROM tracking_feed UNPIVOT (
    raw_value FOR column_name IN (offense_formation, player_position, possession_team, home_team, visitor_team)
))
ANTI JOIN (SELECT * FROM tracking UNPIVOT (
    raw_value FOR column_name IN (offense_formation, player_position, possession_team, home_team, visitor_team)
)) USING (column_name, raw_value)
GROUP BY column_name, raw_value
