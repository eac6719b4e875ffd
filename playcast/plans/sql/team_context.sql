-- The versions of each side's team columns.
-- uses: sided_rows
SELECT DISTINCT
    play_id, side, score, team_code, offense_personnel, defense_personnel, defenders_in_box,
    formation[1] AS formation_ace,
    formation[2] AS formation_empty,
    formation[3] AS formation_i_form,
    formation[4] AS formation_jumbo,
    formation[5] AS formation_pistol,
    formation[6] AS formation_shotgun,
    formation[7] AS formation_singleback,
    formation[8] AS formation_wildcat
FROM sided_rows
WHERE batch_id IS NULL
