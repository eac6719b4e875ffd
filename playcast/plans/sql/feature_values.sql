-- One row per feature and training play or feed delivery, with the unscaled value.
-- uses: play_rows, pivot_names
WITH plays AS (
    SELECT * FROM play_rows WHERE batch_id IS NOT NULL OR yards BETWEEN -99 AND 99
), stated AS (
    SELECT *
    FROM (
        SELECT batch_id, play_id, COLUMNS(
            lambda name: NOT regexp_matches(name, '_id$|^yards$|personnel|team_code|position|formation')
        )::DOUBLE
        FROM plays
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (batch_id, play_id))))
    UNION ALL
    SELECT batch_id, play_id, unnest((SELECT names FROM pivot_names)), unnest(position_pivot) FROM plays
    UNION ALL
    SELECT
        batch_id,
        play_id,
        name || '_' || unnest(['ace', 'empty', 'i_form', 'jumbo', 'pistol', 'shotgun', 'singleback', 'wildcat']),
        unnest(flags)
    FROM plays UNPIVOT (flags FOR name IN (offense_formation, defense_formation))
    UNION ALL
    SELECT batch_id, play_id, name || '_' || category, 1
    FROM plays UNPIVOT (category FOR name IN (offense_team_code, defense_team_code, rusher_position))
), expected AS (
    SELECT
        batch_id, play_id, yards, unnest((SELECT list(DISTINCT feature) FROM stated WHERE batch_id IS NULL)) AS feature
    FROM plays
)
SELECT e.*, coalesce(s.value, 0) AS value
FROM expected e
LEFT JOIN stated s ON e.batch_id IS NOT DISTINCT FROM s.batch_id AND e.play_id = s.play_id AND e.feature = s.feature
